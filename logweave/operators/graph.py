"""Connected components of an undirected graph held in an edge table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.session import use_checkpoint_root


def component_labels(edges: DataFrame) -> DataFrame:
    """``id`` and ``label`` of every vertex: the smallest id of its component.

    ``edges`` has columns ``src`` and ``dst`` of one orderable type; edges with
    a NULL end are ignored and a self-loop only names its vertex.  In each round
    a vertex takes the smallest label among its neighbours and also offers it to
    the vertex its current label names, so whole trees merge at once; then every
    label is replaced by its own label.  Rounds grow with the logarithm of the
    longest path and end when no label changes.  Each round is checkpointed, so
    a lost executor repeats one round at most.  Joins on a hub vertex are left
    to adaptive execution, which splits them.
    """
    use_checkpoint_root(edges.sparkSession)
    given = edges.select("src", "dst").where("src is not null and dst is not null")
    both = given.union(given.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    links = both.distinct().checkpoint()
    labels = links.select(F.col("src").alias("id")).distinct().withColumn("label", F.col("id"))
    links = links.where("src != dst")
    while True:
        near = (
            links.join(labels.withColumnRenamed("id", "dst"), "dst")
            .groupBy(F.col("src").alias("id"))
            .agg(F.min("label").alias("_near"))
        )
        own = F.struct("id", F.least("label", "_near").alias("label"), F.col("label").alias("_old"))
        passed_on = F.struct(
            F.col("label").alias("id"),
            F.least("label", "_near").alias("label"),
            F.lit(None).cast(labels.schema["label"].dataType).alias("_old"),
        )
        hooked = (
            labels.join(near, "id", "left")
            .select(F.inline(F.array(own, passed_on)))
            .groupBy("id")
            .agg(F.min("label").alias("label"), F.max("_old").alias("_old"))
        )
        parents = hooked.select(F.col("id").alias("label"), F.col("label").alias("_up"))
        step = hooked.join(parents, "label").select("id", F.col("_up").alias("label"), "_old").checkpoint()
        labels = step.select("id", "label")
        if step.where("label != _old").isEmpty():
            return labels

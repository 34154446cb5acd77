"""Personal data in whole texts: fixed formats, and identifiers learnt from their contexts.

E-mail addresses, IP addresses, card and phone numbers are recognised by format.
They seed a bootstrap: the two words before a seed form a pattern, a pattern is
trusted as far as it is followed by known identifiers wherever it occurs, and
trusted patterns name further identifiers of the same kind, which in turn raise
or lower patterns.  Everything runs as DataFrame functions.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.llm.ngrams import WORD, count_grams
from logweave.session import use_checkpoint_root

#: Kinds in the order in which spans with one start are listed.
KINDS = ("email", "ip", "card", "phone")

# Matches are the leftmost ones.  A run of characters that could begin one is
# entered at its start or where the last match ended, so that no run is tried
# again from each of its characters.
_FORMATS = {
    "email": (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@"),
    "ip": (r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", "."),
    "card": (r"[0-9]++(?:[\x20-][0-9]++)*+", None),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", "+"),
}
#: Any stretch without white space that holds a digit or an at sign.
_CANDIDATE = r"(?:\G|(?<!\S))[^\s0-9@]*+[0-9@]\S*+"
#: Characters before a match in which its context is looked for.
_REACH = 80


def _matches(text: Column, kind: str, pattern: str) -> Column:
    """An array with a struct for each match: its number, the length of the gap before it and the end of that gap."""
    gaps = F.split(text, pattern, -1)
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return F.transform(
        F.arrays_zip(found.alias("value"), F.slice(gaps, 1, F.size(found)).alias("gap")),
        lambda x, i: F.struct(
            F.lit(kind).alias("kind"),
            i.alias("nth"),
            F.length(x["gap"]).alias("skipped"),
            x["value"].alias("value"),
            F.when(i >= 0, F.right(x["gap"], F.lit(_REACH))).alias("before"),
        ),
    )


def _luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    backwards = F.split(F.reverse(digits), "")

    def add(total: Column, x: Column) -> Column:
        twice = x["d"].cast("int") * (x["i"] % 2 + 1)
        return total + twice % 10 + (twice / 10).cast("int")

    numbered = F.transform(backwards, lambda d, i: F.struct(d.alias("d"), i.alias("i")))
    return F.aggregate(numbered, F.lit(0), add) % 10 == 0


def _valid() -> Column:
    digits = F.regexp_replace("value", "[^0-9]", "")
    n = F.length(digits)
    small = F.forall(F.split("value", r"\."), lambda part: part.rlike("^0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])$"))
    return (
        F.when(F.col("kind") == "ip", small)
        .when(F.col("kind") == "card", F.when(n.between(12, 19), _luhn(digits)).otherwise(False))
        .when(F.col("kind") == "phone", n.between(9, 15))
        .otherwise(True)
    )


def _located(texts: DataFrame) -> DataFrame:
    """Format matches and candidates of all texts with start, end and the two words before."""
    text = F.col("text")
    has_digit = text.rlike("[0-9]")
    none = F.expr("cast(array() as array<struct<kind:string,nth:int,skipped:int,value:string,before:string>>)")
    parts = [
        F.when((F.contains(text, F.lit(mark)) if mark else F.lit(True)) & (has_digit | F.lit(kind == "email")), _matches(text, kind, pattern)).otherwise(none)
        for kind, (pattern, mark) in _FORMATS.items()
    ]
    parts.append(F.when(has_digit | F.contains(text, F.lit("@")), _matches(text, "?", _CANDIDATE)).otherwise(none))
    # Positions add up over the matches of one text, so copies of a row must not add to them.
    found = texts.select("id", F.inline(F.concat(*parts))).distinct()
    so_far = Window.partitionBy("id", "kind").orderBy("nth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    length = F.length("value")
    end = F.sum(F.col("skipped") + length).over(so_far)
    near = F.regexp_extract_all(F.lower("before"), F.lit(WORD), F.lit(0))
    return found.select(
        "id",
        "kind",
        (end - length).alias("start"),
        end.alias("end"),
        "value",
        F.when(F.size(near) >= 2, F.slice(near, -2, 2)).alias("context"),
    )


def personal_data(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_seeds: int = 5,
    confidence: float = 0.5,
    rounds: int = 3,
) -> DataFrame:
    """``id_col``, ``kind``, ``start``, ``end``, ``value`` and ``by_format`` of each identifier found.

    Positions are code points, the end exclusive.  Format matches are all
    reported.  A pattern takes part if at least ``min_seeds`` different seeds
    follow it, however large the table; its score is the share of its
    occurrences that an identifier follows, each weighed by its own score, and a
    candidate scores as its best pattern does.  After ``rounds`` rounds, candidates of at least ``confidence``
    that overlap no format match are reported with the pattern's usual kind.
    The two words are looked for in the 80 characters before a match, back to
    the last match of its kind.

    NULL and empty texts hold nothing.  Rows that repeat are searched once;
    rows that share an id should have one text.  Other columns are ignored.
    """
    use_checkpoint_root(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("id is not null and text is not null")
    located = _located(texts).where((F.col("kind") == "?") | _valid()).checkpoint()
    seeds = located.where("kind != '?'")

    # A candidate that touches a format match is that match.
    order = Window.partitionBy("id").orderBy("start", F.col("end").desc(), "kind")
    real = F.col("kind") != "?"
    reached = F.max(F.when(real, F.col("end"))).over(order.rowsBetween(Window.unboundedPreceding, -1))
    next_start = F.min(F.when(real, F.col("start"))).over(order.rowsBetween(1, Window.unboundedFollowing))
    same_start = F.max(F.when(real, F.col("end"))).over(Window.partitionBy("id", "start"))
    clear = F.coalesce(reached <= F.col("start"), F.lit(True)) & F.coalesce(next_start >= F.col("end"), F.lit(True)) & same_start.isNull()
    unknown = located.withColumn("clear", clear).where("clear and kind = '?' and context is not null").drop("clear")

    patterns = (
        seeds.where("context is not null")
        .groupBy("context", "kind")
        .agg(F.count("*").alias("n"), F.count_distinct("value").alias("different"))
        .groupBy("context")
        .agg(F.sum("n").alias("known"), F.sum("different").alias("different"), F.max_by("kind", "n").alias("kind"))
        .where(F.col("different") >= min_seeds)
    )
    follows = unknown.groupBy("context", "value").agg(F.count("*").alias("n"))
    patterns = patterns.join(follows.select("context").distinct(), "context", "left_semi").checkpoint()
    seen = count_grams(texts, patterns.select(F.col("context").alias("gram")), 2)
    patterns = patterns.join(seen.withColumnRenamed("gram", "context"), "context")
    edges = follows.join(patterns, "context").checkpoint()

    score = F.col("known") / F.col("places")
    ranked = edges.withColumn("score", score)
    for _ in range(rounds):
        best = ranked.groupBy("value").agg(F.max("score").alias("value_score"))
        gained = (
            edges.join(best, "value").groupBy("context").agg(F.sum(F.col("n") * F.col("value_score")).alias("gained"))
        )
        ranked = edges.join(gained, "context").withColumn("score", F.least(F.lit(1.0), (F.col("known") + F.col("gained")) / F.col("places")))
    trusted = ranked.where(F.col("score") >= confidence)
    kinds = trusted.groupBy("value").agg(F.max_by("kind", F.struct("score", "kind")).alias("kind"))
    learnt = unknown.drop("kind").join(kinds, "value")
    columns = [F.col("id").alias(id_col), "kind", "start", "end", "value"]
    return seeds.select(*columns, F.lit(True).alias("by_format")).unionByName(
        learnt.select(*columns, F.lit(False).alias("by_format"))
    )


def span_list(found: DataFrame, id_col: str, by_format_only: bool) -> Column:
    """Aggregate that writes spans as ``kind:start:end``, by start and then kind, joined by commas."""
    rank = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    span = F.struct("start", rank.alias("rank"), "end", F.concat_ws(":", "kind", "start", "end").alias("text"))
    chosen = F.when(F.col("by_format"), span) if by_format_only else span
    return F.array_join(F.transform(F.array_sort(F.collect_list(chosen)), lambda x: x["text"]), ",")


def redact(
    docs: DataFrame, found: DataFrame, id_col: str = "doc_id", text_col: str = "text", broadcast_spans: int = 500_000
) -> DataFrame:
    """Replace every span of ``found`` in the text by its kind in brackets; overlapping spans become one.

    All columns and rows of ``docs`` stay, with the text column changed only
    where something was found.  Up to ``broadcast_spans`` spans go to every task,
    so that no text is shuffled; more are joined by a shuffle.
    """
    use_checkpoint_root(docs.sparkSession)
    found = found.checkpoint()
    earlier = Window.partitionBy(id_col).orderBy("start", "end", "kind")
    reached = F.max("end").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    runs = found.withColumn("_new", F.coalesce(reached <= F.col("start"), F.lit(True)).cast("int"))
    runs = runs.withColumn("_run", F.sum("_new").over(earlier.rowsBetween(Window.unboundedPreceding, 0)))
    merged = runs.groupBy(id_col, "_run").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.min_by("kind", F.struct("start", "end", "kind")).alias("kind")
    )
    before = Window.partitionBy(id_col).orderBy("start")
    cuts = merged.withColumn("_from", F.lag("end", 1, 0).over(before))
    cuts = cuts.groupBy(id_col).agg(F.array_sort(F.collect_list(F.struct("start", "end", "_from", "kind"))).alias("_cuts"))
    if found.count() <= broadcast_spans:
        cuts = F.broadcast(cuts)
    text = F.col(text_col)
    pieces = F.transform(
        "_cuts", lambda c: F.concat(F.substring(text, c["_from"] + 1, c["start"] - c["_from"]), F.lit("["), c["kind"], F.lit("]"))
    )
    rest = F.substring(text, F.element_at("_cuts", -1)["end"] + 1, F.length(text))
    redacted = F.when(F.col("_cuts").isNull(), text).otherwise(F.concat(F.array_join(pieces, ""), rest))
    return docs.join(cuts, id_col, "left").withColumn(text_col, redacted).select(*docs.columns)

"""Small Hadoop FileSystem helpers, so paths may be local, HDFS or object stores."""

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def read_small_text(spark: SparkSession, path: str) -> str | None:
    """Content of a small marker file, or None when it does not exist."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    try:
        jvm = spark.sparkContext._jvm
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def read_properties(spark: SparkSession, path: str) -> dict[str, str]:
    """Names and values of a Java properties file."""
    fs, hpath = _fs_and_path(spark, path)
    properties = spark.sparkContext._jvm.java.util.Properties()
    stream = fs.open(hpath)
    try:
        properties.load(stream)
    finally:
        stream.close()
    return {name: properties.getProperty(name) for name in properties.stringPropertyNames()}


def write_small_text(spark: SparkSession, path: str, text: str) -> None:
    """Create (or replace) a small marker file."""
    fs, hpath = _fs_and_path(spark, path)
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def list_data_files(spark: SparkSession, path: str, recursive: bool = True) -> list[str]:
    """Data files under ``path``, skipping hidden and metadata files."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    found = []
    it = fs.listFiles(hpath, recursive)
    while it.hasNext():
        st = it.next()
        name = st.getPath().getName()
        if name.startswith(("_", ".")):
            continue
        parent = st.getPath().getParent().toString()
        if "/_" in parent.replace(hpath.toString(), "", 1):
            continue
        found.append(st.getPath().toString())
    return sorted(found)


def qualify(spark: SparkSession, path: str) -> str:
    """Fully qualified form of a path (scheme and authority included)."""
    fs, hpath = _fs_and_path(spark, path)
    return fs.makeQualified(hpath).toString()

"""Path utilities and small-file I/O for the Spark session's Hadoop file systems."""

import re
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# File extensions that Spark's text reader decompresses automatically.
COMPRESSED_SUFFIX_REGEX = r"(?i)\.(gz|gzip|bz2|deflate|lz4|snappy|zst|zstd)\z"


def is_hidden(path: str) -> bool:
    """Return whether Spark's readers skip this file or directory as hidden."""
    return path.rpartition("/")[2].startswith((".", "_"))


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def percent_decode(value: Column | str) -> Column:
    """Decode ``%`` escapes, leaving plus signs unchanged."""
    return F.url_decode(F.replace(value, F.lit("+"), F.lit("%2B")))


def uri_to_path(uri: Column | str) -> Column:
    """Convert a file URI reported by Spark to the format of :meth:`HadoopPath.qualified`."""
    return F.regexp_replace(percent_decode(uri), r"\A([^:/]+):///", "$1:/")


def list_scan_files(scan_df: DataFrame) -> DataFrame:
    """Return the ``uri`` of each input file of a scan, without transferring the listing out of the JVM."""
    spark = scan_df.sparkSession
    uris = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        scan_df._jdf.inputFiles()
    )
    listing_jdf = spark._jsparkSession.createDataset(
        uris, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    ).toDF()
    return DataFrame(listing_jdf, spark).toDF("uri")


def _get_hadoop_conf(spark: SparkSession, location: str):
    """Return the Hadoop configuration, including session-level mounts and credentials unless the path is local."""
    if location.startswith("file:"):
        return spark._jsc.hadoopConfiguration()
    return spark._jsparkSession.sessionState().newHadoopConf()


class HadoopPath:
    """A Hadoop path, resolved the same way as in Spark's readers and writers."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(location)
        self._system = self._path.getFileSystem(_get_hadoop_conf(spark, location))

    def qualified(self) -> str:
        """Return the absolute path with its scheme, which resolves identically on every node."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        """Return whether this path is an existing file."""
        return self._system.isFile(self._path)

    def names(self) -> list[str]:
        """List the entry names in this directory. Intended for small directories."""
        return [
            status.getPath().getName() for status in self._system.listStatus(self._path)
        ]

    def make_folder(self) -> None:
        """Create the directory if it does not exist."""
        if not self.exists():
            self._system.mkdirs(self._path)

    def move(self, name: str, folder: "HadoopPath") -> None:
        """Move the entry ``name`` from this directory into ``folder``, where it must not already exist."""
        source, target = (
            HadoopPath(self._spark, f"{parent._path.toString()}/{name}")
            for parent in (self, folder)
        )
        folder.make_folder()
        if target.exists() or not self._system.rename(source._path, target._path):
            raise OSError(f"Cannot move {source.qualified()} to {target.qualified()}")

    def copy_to(self, target: "HadoopPath") -> None:
        """Copy this file to ``target``, which must not already exist."""
        copy = self._spark._jvm.org.apache.hadoop.fs.FileUtil.copy
        copy(
            self._system,
            self._path,
            target._system,
            target._path,
            False,
            False,
            self._system.getConf(),
        )

    def read(self) -> bytes:
        """Read the whole file into memory. Intended for small files."""
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create(self, content: bytes) -> None:
        """Atomically create a file with ``content``; never overwrite an existing file."""
        temp_path = HadoopPath(
            self._spark, f"{self._path.toString()}.{uuid.uuid4().hex}.draft"
        )._path
        stream = self._system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists() or not self._system.rename(temp_path, self._path):
            raise FileExistsError(f"{self.qualified()} was written by another run")

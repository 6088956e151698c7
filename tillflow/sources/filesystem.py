"""File system helpers for any Hadoop-compatible storage that Spark can access."""

from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def qualified(spark: SparkSession, path: str, escaped: bool = True) -> str:
    """Return the fully qualified path, as a percent-encoded URI if ``escaped`` or else as a Hadoop path string."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    hadoop_path = filesystem.makeQualified(hadoop_path)
    return hadoop_path.toUri().toASCIIString() if escaped else hadoop_path.toString()


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    return filesystem.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of the entries in a folder, or an empty list if the folder does not exist."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not filesystem.exists(hadoop_path):
        return []
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        filesystem.listStatus(hadoop_path)
    )
    if len(paths) == 0:
        return []
    # Fetch a single "{path,path}" string to avoid one Py4J call per entry, since a stream adds an entry every batch.
    listing = spark._jvm.org.apache.commons.lang3.ArrayUtils.toString(paths)
    return f",{listing[1:-1]}".split(f",{paths[0].getParent().toString()}/")[1:]


def check_safe_to_overwrite(spark: SparkSession, folder: str) -> None:
    """Raise ``FileExistsError`` if the folder contains anything other than Spark part files and marker files.

    An overwrite deletes the folder's contents, so this guards against data loss from a mistyped path.
    """
    filesystem, hadoop_path = _get_filesystem_and_path(spark, folder)
    if filesystem.exists(hadoop_path):
        output_files = (
            filesystem.globStatus(hadoop_path.suffix("/{part-*,.part-*,_*,._*}")) or ()
        )
        if len(output_files) != len(filesystem.listStatus(hadoop_path)):
            raise FileExistsError(
                f"{folder} holds something other than an earlier output and is not replaced."
            )


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file and any missing parent folders. Fails if the file already exists."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    filesystem.create(hadoop_path, False).close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, creating any missing parent folders. Fails if the file already exists."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(filesystem.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Return the full contents of a small text file."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(filesystem.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


@contextmanager
def temporary_folder(spark: SparkSession, path: str) -> Iterator[None]:
    """Create a temporary folder that is deleted when the context exits."""
    create_temporary_folder(spark, path)
    try:
        yield
    finally:
        filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
        filesystem.delete(hadoop_path, True)
        filesystem.cancelDeleteOnExit(hadoop_path)


def create_temporary_folder(spark: SparkSession, path: str) -> None:
    """Create a temporary folder that is deleted when the application exits."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    if filesystem.exists(hadoop_path):
        raise FileExistsError(path)
    filesystem.mkdirs(hadoop_path)
    filesystem.deleteOnExit(hadoop_path)

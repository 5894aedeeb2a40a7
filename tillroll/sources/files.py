"""Directory listings, renames and marker files on any Hadoop-compatible file system."""

from collections.abc import Callable, Iterable

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession

# Spark ignores files and directories whose names start with an underscore or a dot.
_VISIBLE = "[^_.]*"


def resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = resolve(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether a path is an existing file rather than a directory."""
    fs, hadoop_path = resolve(spark, path)
    return fs.isFile(hadoop_path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern, in sorted order."""
    fs, hadoop_path = resolve(spark, pattern)
    paths = _get_java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.globStatus(hadoop_path)
    )
    if not paths:
        return []
    # Join the paths into one string in the JVM to avoid several Py4J round trips per path.
    return sorted(
        _get_java_class(spark, "scala.collection.immutable.ArraySeq")
        .unsafeWrapArray(paths)
        .mkString("\0")
        .split("\0")
    )


def list_data_files(spark: SparkSession, dataset: str) -> list[str]:
    """Return Parquet file paths relative to the dataset root. All files must be at the same partition depth."""
    dir_pattern, depth = dataset, 1
    while not (data_files := glob(spark, f"{dir_pattern}/{_VISIBLE}.parquet")) and glob(
        spark, f"{dir_pattern}/{_VISIBLE}"
    ):
        dir_pattern, depth = f"{dir_pattern}/{_VISIBLE}", depth + 1
    return ["/".join(path.split("/")[-depth:]) for path in data_files]


def file_sizes(spark: SparkSession, folder: str) -> dict[str, int]:
    """Return the size in bytes of each data file directly under ``folder``, keyed by path."""
    fs, hadoop_path = resolve(spark, f"{folder}/{_VISIBLE}")
    return {
        status.getPath().toString(): status.getLen()
        for status in fs.globStatus(hadoop_path)
        if status.isFile()
    }


def move(spark: SparkSession, source: str, target: str, names: Iterable[str]) -> None:
    """Move the relative paths in ``names`` from ``source`` to ``target``, skipping any that already exist there."""
    fs = resolve(spark, source)[0]
    path_cls = _get_java_class(spark, "org.apache.hadoop.fs.Path")
    for name in names:
        source_path = path_cls(f"{source}/{name}")
        target_path = path_cls(f"{target}/{name}")
        if not (
            fs.exists(target_path)
            or fs.mkdirs(target_path.getParent())
            and fs.rename(source_path, target_path)
        ):
            raise OSError(f"Could not move {name} from {source} to {target}.")


def check_no_path_overlap(
    spark: SparkSession, input_path: str, output_path: str, allow_inside: bool = False
) -> None:
    """Raise if overwriting ``output_path`` would delete the input, or a later run would read the output as input."""

    def qualify_path(path: str) -> str:
        fs, hadoop_path = resolve(spark, path)
        return fs.makeQualified(hadoop_path).toString().rstrip("/") + "/"

    if qualify_path(input_path).startswith(qualify_path(output_path)):
        raise ValueError(
            f"The output {output_path} would replace the input {input_path}."
        )
    if (
        qualify_path(output_path).startswith(qualify_path(input_path))
        and not allow_inside
    ):
        raise ValueError(
            f"The output {output_path} lies inside the input {input_path}, and would be read with it."
        )


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, hadoop_path = resolve(spark, path)
    fs.create(hadoop_path, True).close()


def run_once(spark: SparkSession, marker: str, step: Callable[[], object]) -> None:
    """Run an idempotent step, unless the ``marker`` file shows that it has already completed."""
    if not exists(spark, marker):
        step()
        touch(spark, marker)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically by writing a temporary file and renaming it."""
    fs, temp_path = resolve(spark, f"{path}.draft")
    stream = fs.create(temp_path, True)
    stream.write(text.encode())
    stream.close()
    if not fs.rename(temp_path, resolve(spark, path)[1]):
        raise OSError(f"Could not create {path}.")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file."""
    fs, hadoop_path = resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def _get_java_class(spark: SparkSession, name: str) -> JavaClass:
    return getattr(spark._jvm, name)

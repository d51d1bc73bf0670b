"""Hadoop FileSystem helpers for operations other than table reads, on any storage that Spark can access."""

import re
import uuid
from collections.abc import Iterator
from contextlib import closing
from functools import cached_property
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from saltveil.errors import StorageError

HIDDEN = re.compile(r"/(\.|_[^/=]*(/|$))")


class Location:
    """A file or folder path. Deletion is only available through ``OwnedFolder``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._text = str(path).rstrip("/")

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self._text}/{name}")

    def _java(self, class_name: str) -> Any:
        return getattr(self.spark._jvm, class_name)

    @cached_property
    def _path(self) -> Any:
        return self._java("org.apache.hadoop.fs.Path")(self._text)

    @cached_property
    def _fs(self) -> Any:
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def contains(self, other: "Location") -> bool:
        """Return whether ``other`` is this location or one of its descendants."""
        self_uri, other_uri = (
            location._fs.makeQualified(location._path).toString() + "/"
            for location in (self, other)
        )
        return other_uri.startswith(self_uri)

    def shares_filesystem(self, other: "Location") -> bool:
        return self._fs.getUri().equals(other._fs.getUri())

    def names(self) -> list[str]:
        """List this folder's entry names. Return an empty list if it does not exist; other errors propagate."""
        if not self.exists():
            return []
        # Concatenate the paths in the JVM, since one Py4J call per entry would take minutes for a large folder.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._fs.listStatus(self._path)
        )
        listing = self._java("scala.Predef").genericWrapArray(paths).mkString("\0")
        return sorted(path.rpartition("/")[2] for path in listing.split("\0") if path)

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def read_text(self) -> str:
        with closing(self._fs.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create(self, content: bytes) -> None:
        """Write a small file, failing if it already exists."""
        with closing(self._fs.create(self._path, False)) as stream:
            stream.write(bytearray(content))

    def claim(self, file_name: str, text: str) -> bool:
        """Atomically create this folder containing one small file. Return False if another writer created it first.

        A rename never overwrites a non-empty folder, so reading the file back identifies which writer succeeded.
        """
        if self.exists():
            return False
        staging_folder = Location(self.spark, f"{self._text}.{uuid.uuid4().hex}")
        (staging_folder / file_name).create(text.encode())
        if not self._fs.rename(staging_folder._path, self._path) and not self.exists():
            raise StorageError(f"cannot create {self}")
        return (self / file_name).read_text() == text

    def move_to(self, target: "Location") -> None:
        self._fs.mkdirs(target._path.getParent())
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise StorageError(f"cannot move {self} to {target}")

    def data_files(self) -> Iterator["Location"]:
        """Lazily list files recursively, skipping those that Spark treats as hidden."""
        prefix_length = len(self._fs.makeQualified(self._path).toString())
        files = self._fs.listFiles(self._path, True)
        while files.hasNext():
            path = files.next().getPath().toString()
            if not HIDDEN.search(path[prefix_length:]):
                yield Location(self.spark, path)

    def footer_columns(self) -> list[str]:
        """Read the column names from this Parquet file's footer without starting a Spark job."""
        file = self._java("org.apache.parquet.hadoop.util.HadoopInputFile").fromPath(
            self._path, self._fs.getConf()
        )
        with closing(
            self._java("org.apache.parquet.hadoop.ParquetFileReader").open(file)
        ) as reader:
            return [
                field.getName()
                for field in reader.getFileMetaData().getSchema().getFields().toArray()
            ]


class OwnedFolder:
    """A uniquely named folder that the current run owns and can therefore safely delete."""

    def __init__(self, parent: Location):
        self.name = uuid.uuid4().hex
        self._parent = parent

    @property
    def location(self) -> Location:
        return self._parent / self.name

    def remove(self) -> None:
        folder = self.location
        folder._fs.delete(folder._path, True)

    def remove_files(self, names: set[str]) -> None:
        """Delete the named files directly inside this folder, ignoring any that do not exist."""
        for name in names.intersection(self.location.names()):
            file = self.location / name
            file._fs.delete(file._path, False)


def write_parquet(
    rows: DataFrame, folder: OwnedFolder, metrics: dict[str, Column], **options: str
) -> dict[str, Any]:
    """Write rows as Parquet to a new folder and return the metrics observed in the same pass."""
    observation = Observation()
    observed_df = rows.observe(
        observation, *[metric.alias(name) for name, metric in metrics.items()]
    )
    observed_df.write.options(**options).parquet(str(folder.location))
    return observation.get

"""A Spark sink for archives: every row becomes one object, and a task writes many of them.

Rows name their object (``object_key``) and its text (``document``). Objects are
written under keys that no earlier attempt used; whoever keeps the archive lists the
keys of a finished write, so objects of a failed one are never seen.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage

# Ship this module's code with each task, so executors need not have the
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NAME = "text_objects"


@dataclass
class Written(WriterCommitMessage):
    objects: int


class ObjectWriter(DataSourceWriter):
    def __init__(self, root: str):
        self.root = root

    def write(self, rows: Iterator[Row]) -> Written:
        store, root = FileSystem.from_uri(self.root)
        folders, count = set(), 0
        for row in rows:
            path = f"{root}/{row.object_key}"
            folder = path.rpartition("/")[0]
            if folder not in folders:
                store.create_dir(folder, recursive=True)
                folders.add(folder)
            with store.open_output_stream(path) as out:
                out.write(row.document.encode())
            count += 1
        return Written(count)


class TextObjects(DataSource):
    @classmethod
    def name(cls) -> str:
        return NAME

    def writer(self, schema, overwrite: bool) -> DataSourceWriter:
        return ObjectWriter(self.options["path"])


def write_objects(documents: DataFrame, root: str) -> None:
    """Write the columns object_key and document as objects under ``root``."""
    documents.sparkSession.dataSource.register(TextObjects)
    documents.select("object_key", "document").write.format(NAME).mode("append").save(root)


def read_objects(spark, root: str, folder: str) -> DataFrame:
    """All objects (object_key, document) in a folder under ``root`` and the folders in it."""
    key = F.regexp_extract(F.col("_metadata.file_path"), f"/({folder}/[^/]+/[^/]+)$", 1)
    objects = spark.read.option("recursiveFileLookup", "true").text(f"{root}/{folder}", wholetext=True)
    return objects.select(key.alias("object_key"), F.col("value").alias("document"))

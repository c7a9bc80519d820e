"""Small text files on the shared store, through the file system that Spark uses."""

from __future__ import annotations

import os
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class Storage:
    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._gateway = spark.sparkContext._gateway
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _at(self, path: str):
        place = self._jvm.org.apache.hadoop.fs.Path(path)
        return place, place.getFileSystem(self._conf)

    def sizes(self, folder: str) -> dict[str, int]:
        """Size in bytes of everything in a folder by name, without hidden files; none if it is absent."""
        place, system = self._at(folder)
        if not system.exists(place):
            return {}
        found = {entry.getPath().getName(): entry.getLen() for entry in system.listStatus(place)}
        return {name: size for name, size in found.items() if name[0] not in "._"}

    def read(self, path: str) -> str:
        place, system = self._at(path)
        stream = system.open(place)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, path: str, text: str) -> bool:
        """Write a whole new file at once; False if another writer made it first."""
        draft = os.path.join(os.path.dirname(path), f"_{uuid.uuid4().hex}")
        source, system = self._at(draft)
        stream = system.create(source)
        stream.write(text.encode())
        stream.close()
        target, _ = self._at(path)
        options = self._gateway.new_array(self._jvm.org.apache.hadoop.fs.Options.Rename, 0)
        context = self._jvm.org.apache.hadoop.fs.FileContext.getFileContext(system.getUri(), self._conf)
        try:
            context.rename(source, target, options)
            return True
        except Py4JJavaError as error:
            system.delete(source, False)
            if "FileAlreadyExistsException" in error.java_exception.getClass().getName():
                return False
            raise

    def delete(self, path: str) -> None:
        place, system = self._at(path)
        system.delete(place, True)

"""Numpy arrays in a folder that all executors share, written by tasks and memory-mapped by workers."""

from __future__ import annotations

import tempfile
import uuid
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from corate.llm.storage import checkpoint_folder


class ArrayStore:
    """Named flat arrays in one new folder. Writing a name again replaces the whole array, so a repeated task does no harm.

    Whole numbers take as few bytes as the largest one needs. The last byte of a file names the type of its numbers.
    """

    def __init__(self, uri: str):
        self.uri = uri
        self._mapped: dict[str, np.ndarray] = {}

    @classmethod
    def create(cls, spark: SparkSession) -> ArrayStore:
        """A store in the session's checkpoint folder."""
        store = cls(f"{checkpoint_folder(spark)}/arrays-{uuid.uuid4().hex}")
        files, path = store._files()
        files.create_dir(path)
        return store

    def __getstate__(self) -> dict:
        return {"uri": self.uri, "_mapped": {}}

    def _files(self) -> tuple[fs.FileSystem, str]:
        if self.uri.startswith("file:"):
            return fs.LocalFileSystem(), "/" + self.uri.removeprefix("file:").lstrip("/")
        return fs.FileSystem.from_uri(self.uri)

    def write(self, name: str, array: np.ndarray) -> None:
        files, path = self._files()
        part = f"{path}/{name}.{uuid.uuid4().hex}"
        if array.dtype.kind == "u":
            array = array.astype(np.min_scalar_type(array.max(initial=0)))
        with files.open_output_stream(part) as out:
            out.write(pa.py_buffer(np.ascontiguousarray(array)))
            out.write(array.dtype.char.encode())
        files.move(part, f"{path}/{name}")

    def read(self, name: str) -> np.ndarray:
        """The array, mapped into memory; from a remote store by way of a temporary file that has no name. An array never
        written is empty."""
        if name not in self._mapped:
            files, path = self._files()
            source = f"{path}/{name}"
            if not files.get_file_info(source).size:
                self._mapped[name] = np.empty(0, np.uint64)
            elif isinstance(files, fs.LocalFileSystem):
                self._mapped[name] = self._map(source)
            else:
                with tempfile.TemporaryFile() as copy, files.open_input_stream(source) as stream:
                    while block := stream.read(8 << 20):
                        copy.write(block)
                    copy.flush()
                    self._mapped[name] = self._map(copy)
        return self._mapped[name]

    @staticmethod
    def _map(file: str | BinaryIO) -> np.ndarray:
        whole = np.memmap(file, np.uint8, "r").view(np.ndarray)  # slices of a plain array cost less
        return whole[:-1].view(chr(whole[-1]))

    def delete(self) -> None:
        """Remove the folder that ``create`` made."""
        files, path = self._files()
        files.delete_dir(path)

"""Read and write binary task output on shared storage, with an index of the committed files.

A task cannot know whether Spark will commit its attempt. Each file is therefore renamed only once it is
complete, its final name includes a content hash, and readers rely on a Parquet index that Spark commits.
"""

import hashlib
import uuid
from collections.abc import Iterable

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from epispark.sources import filesystem

INDEX_FILENAME = "index.parquet"


def create_output_dir(spark: SparkSession, directory: str) -> str:
    """Create an output directory and return its qualified path. Raise ``FileExistsError`` if it is not empty."""
    if filesystem.list_names(spark, directory):
        raise FileExistsError(f"{directory} is not empty")
    filesystem.make_folder(spark, directory)
    return filesystem.qualify_path(spark, directory)


def write_file(directory: str, stem: str, suffix: str, chunks: Iterable[bytes]) -> str:
    """Stream ``chunks`` to a new file in the fully qualified ``directory`` and return the filename."""
    storage, path = _resolve_filesystem(directory)
    temp_path = f"{path}/.{stem}-{uuid.uuid4().hex}"
    digest = hashlib.sha256()
    with storage.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        for chunk in chunks:
            stream.write(chunk)
            digest.update(chunk)
    filename = f"{stem}-{digest.hexdigest()[:16]}{suffix}"
    storage.move(temp_path, f"{path}/{filename}")
    return filename


def open_file(directory: str, filename: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    storage, path = _resolve_filesystem(directory)
    return storage.open_input_file(f"{path}/{filename}")


def _resolve_filesystem(directory: str) -> tuple[fs.FileSystem, str]:
    if directory.startswith(("file:", "/")):
        return fs.LocalFileSystem(), "/" + directory.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(directory.replace("s3a://", "s3://", 1))

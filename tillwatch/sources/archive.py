"""The upload archive: a table with one row per file, holding its path and full contents."""

from collections.abc import Iterator
from urllib.parse import quote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import regexp_replace, url_decode

from tillwatch.sources.files import Location


def restore_uploads(archive_df: DataFrame, landing_path: str) -> None:
    """Restore each archived upload to its ``file_path`` under ``landing_path``.

    The executors write each file atomically, so a stream never reads a partial file and task
    retries are idempotent. Characters that would allow path traversal, hide a file from Spark or
    act as glob wildcards are percent-encoded. Names that do not end in ``.csv`` get that extension
    appended, since Spark would try to decompress files with certain other extensions.
    """
    landing_zone = Location(archive_df.sparkSession, landing_path)
    landing_zone.make_folder()
    landing_uri = landing_zone.uri().replace("s3a://", "s3://", 1)

    def encode_path_segment(segment: str) -> str:
        encoded = quote(segment, safe="") or "%"
        return f"%{ord(encoded[0]):X}{encoded[1:]}" if encoded[0] in "._" else encoded

    def write_files(uploads: Iterator[Row]) -> None:
        from pyarrow.fs import FileSystem

        file_system, root = FileSystem.from_uri(landing_uri)
        for file_path, csv_text in uploads:
            *parent_segments, name = map(encode_path_segment, file_path.split("/"))
            name = name if name.endswith(".csv") else f"{name}%.csv"
            parent = "/".join([root, *parent_segments])
            temp_path = f"{parent}/.{uuid4().hex}"
            file_system.create_dir(parent)
            with file_system.open_output_stream(temp_path) as file:
                file.write(csv_text.encode())
            file_system.move(temp_path, f"{parent}/{name}")

    archive_df.select("file_path", "csv_text").foreachPartition(write_files)


def to_archived_path(restored_path: Column | str) -> Column:
    """Decode a relative path written by :func:`restore_uploads` to its original ``file_path``."""
    return url_decode(regexp_replace(restored_path, r"%\.csv\z|%(?![0-9A-F]{2})", ""))

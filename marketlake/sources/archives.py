"""ZIP exports as a binary-file listing gives them, and landing their CSVs.

A listing row holds one whole archive in ``content`` (the shape
``spark.read.format("binaryFile")`` produces).  A ZIP archive cannot be split,
so one archive is the unit of work: the listing is spread over tasks by
``archive_id`` and each task expands its archives with Python's ``zipfile``
inside ``mapInPandas``.  Members go out one Arrow batch per member, so a task
holds one archive and one member at a time, never a whole listing.

Landing writes each chosen member byte for byte to
``<root>/<archive_id>/<file_name>`` from the task that read it, piece by piece
through ``pyarrow.fs`` (local disks, HDFS and object stores alike).  Writing a file
replaces it whole, and an archive always lands the same set of files, so a
task retry or a rerun after a stop leaves exactly the same folder.  Files are
never deleted: when an archive is replaced by one with fewer members, the
manifest names what counts, and readers follow it.
"""

from __future__ import annotations

import io
import math
import posixpath
import re
import shutil
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.sources.tables import qualified

BYTES_PER_TASK = 64 * 2**20
COPIED_BYTES = 2**20

MEMBER_SCHEMA = "archive_id bigint, ordinal int, member_name string, file_name string, size bigint, content binary"
MANIFEST_SCHEMA = "archive_id bigint, file_name string, ordinal int, size bigint"


def _kept(archive: zipfile.ZipFile, suffix: str) -> Iterator[tuple[int, zipfile.ZipInfo]]:
    """(ordinal, entry) of the kept members of one archive."""
    for ordinal, info in enumerate(archive.infolist()):
        if not info.is_dir() and info.filename.endswith(suffix):
            yield ordinal, info


def dealt(rows: DataFrame, size: str) -> DataFrame:
    """``rows`` (archive_id and the number of bytes ``size``) dealt over tasks of
    about ``BYTES_PER_TASK`` each.  The number of tasks follows the total size,
    not the cluster's cores of the moment."""
    total, archives = rows.agg(F.sum(size), F.count(F.lit(1))).first()
    tasks = max(1, min(archives, math.ceil((total or 0) / BYTES_PER_TASK)))
    return rows.repartition(tasks, "archive_id")


def extract_members(listing: DataFrame, suffix: str = ".csv") -> DataFrame:
    """One row per kept member: archive_id, ordinal (position among all
    entries), member_name, file_name, size and the decompressed bytes."""

    def expand(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for archive_id, content in zip(batch["archive_id"], batch["content"]):
                # A damaged archive raises, failing the task and the job.
                with zipfile.ZipFile(io.BytesIO(content)) as archive:
                    for ordinal, info in _kept(archive, suffix):
                        yield pd.DataFrame(
                            {
                                "archive_id": [int(archive_id)],
                                "ordinal": [ordinal],
                                "member_name": [info.filename],
                                "file_name": [posixpath.basename(info.filename)],
                                "size": [info.file_size],
                                "content": [archive.read(info)],
                            }
                        )

    return dealt(listing, "length").select("archive_id", "content").mapInPandas(expand, MEMBER_SCHEMA)


def filesystem_of(uri: str):
    """(file system, path) for a worker.  Hadoop's names for S3 are mapped to the
    one that pyarrow knows."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(re.sub(r"^s3[an]://", "s3://", uri))


def land_members(listing: DataFrame, root: str, suffix: str = ".csv") -> DataFrame:
    """Write the winning CSV members of every archive under
    ``<root>/<archive_id>/<file_name>`` and return one manifest row per file.

    The plan writes as it runs; callers materialise it once (see
    ``marketlake.plans.landing``).  A path without a scheme lies on the
    cluster's default file system."""
    uri = qualified(listing.sparkSession, root)

    def land(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, base = filesystem_of(uri)
        for batch in batches:
            for archive_id, content in zip(batch["archive_id"], batch["content"]):
                rows = []
                with zipfile.ZipFile(io.BytesIO(content)) as archive:
                    # Of members with one base name, the last wins.
                    chosen = {posixpath.basename(info.filename): (ordinal, info) for ordinal, info in _kept(archive, suffix)}
                    folder = f"{base.rstrip('/')}/{int(archive_id)}"
                    filesystem.create_dir(folder, recursive=True)
                    for name, (ordinal, info) in sorted(chosen.items()):
                        with archive.open(info) as member, filesystem.open_output_stream(f"{folder}/{name}") as out:
                            shutil.copyfileobj(member, out, COPIED_BYTES)
                        rows.append((int(archive_id), name, ordinal, info.file_size))
                yield pd.DataFrame(rows, columns=["archive_id", "file_name", "ordinal", "size"])

    return dealt(listing, "length").select("archive_id", "content").mapInPandas(land, MANIFEST_SCHEMA)

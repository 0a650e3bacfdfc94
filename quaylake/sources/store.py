"""Move delivered files on the store: land new inbox files, then archive them.

The list of files is a DataFrame and the copies run on the executors
(``mapInPandas`` with ``pyarrow.fs``), spread over tasks, so thousands of files move in
parallel and no file passes through the driver.  Each copy streams the bytes to a
hidden temporary name next to the destination and then renames it, so a retried or
repeated task never leaves a partial file.  Receipts are stored before anything is
archived, and the archive copy is written from the stored receipts.

The library never deletes delivered files: removing archived originals from the inbox is
left to the store's lifecycle rules or to the caller, after the archive receipts are
stored.  A file whose original is already gone but whose copy exists counts as landed or
archived, so a stopped run can be rerun with the same listing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaylake.sources.manifest import (ARCHIVE_PREFIX, INBOX_PREFIX, LANDING_PREFIX,
                                       NoFilesCopied, new_files)

RECEIPT_SCHEMA = "source_key string, landed_key string, size_bytes long, overwrote boolean"
ARCHIVE_SCHEMA = "source_key string, archive_key string, replaced boolean"
PLAN_SCHEMA = "source_key string, target_key string, source_there boolean, target_there boolean"


def _filesystem(store_root: str):
    from pyarrow import fs
    if "://" in store_root:
        return fs.FileSystem.from_uri(store_root)
    return fs.LocalFileSystem(), store_root.rstrip("/")


def _copy(filesystem, src: str, dst: str) -> int:
    """Stream ``src`` to ``dst`` through a temporary name; return the bytes written."""
    from pyarrow import fs as pafs
    parent = dst.rsplit("/", 1)[0]
    filesystem.create_dir(parent, recursive=True)
    tmp = f"{parent}/.{dst.rsplit('/', 1)[-1]}.{uuid.uuid4().hex}.tmp"
    written = 0
    try:
        with filesystem.open_input_stream(src) as fin, filesystem.open_output_stream(tmp) as fout:
            while True:
                chunk = fin.read(1 << 20)
                if not chunk:
                    break
                fout.write(chunk)
                written += len(chunk)
        filesystem.move(tmp, dst)
    except Exception:
        if filesystem.get_file_info(tmp).type == pafs.FileType.File:
            filesystem.delete_file(tmp)
        raise
    if filesystem.get_file_info(dst).type != pafs.FileType.File:
        raise OSError(f"copy of {src} to {dst} did not complete")
    return written


def _copy_or_keep(filesystem, src: str, dst: str) -> int:
    """Copy ``src``, or keep the copy of an earlier run that has since removed it; return its size."""
    from pyarrow import fs as pafs
    if filesystem.get_file_info(src).type == pafs.FileType.File:
        return _copy(filesystem, src, dst)
    there = filesystem.get_file_info(dst)
    if there.type != pafs.FileType.File:
        raise FileNotFoundError(f"neither {src} nor its copy {dst} exists")
    return there.size


def rebase(key, old_prefix: str, new_prefix: str):
    """Replace the leading ``old_prefix`` of a key (only at the start) by ``new_prefix``."""
    return F.concat(F.lit(new_prefix), F.expr(f"substring({key}, {len(old_prefix) + 1})"))


def _spread(df: DataFrame) -> DataFrame:
    """Spread a file list over the cluster's task slots so copies run in parallel."""
    return df.repartition(max(1, df.sparkSession.sparkContext.defaultParallelism))


def _plan(pairs: DataFrame, store_root: str, path: str) -> DataFrame:
    """Record, before anything moves, whether each source and target exists; stored.

    The check has no side effects, so a retried task gives the same answer, and the
    stored plan keeps "existed before this run" true even if a copy task is retried.
    """
    def check(batches):
        import pandas as pd
        from pyarrow import fs as pafs
        filesystem, base = _filesystem(store_root)

        def there(key):
            return filesystem.get_file_info(f"{base}/{key}").type == pafs.FileType.File

        for pdf in batches:
            yield pd.DataFrame({
                "source_key": pdf["source_key"], "target_key": pdf["target_key"],
                "source_there": pd.Series([there(k) for k in pdf["source_key"]], dtype="bool"),
                "target_there": pd.Series([there(k) for k in pdf["target_key"]], dtype="bool")})

    _spread(pairs).mapInPandas(check, PLAN_SCHEMA).write.mode("overwrite").parquet(path)
    return pairs.sparkSession.read.parquet(path)


def land_files(chosen: DataFrame, store_root: str, work_dir: str) -> DataFrame:
    """Copy chosen inbox files to the landing area and store one receipt per file.

    ``chosen`` holds ``object_key``.  The landed key keeps the path below the inbox
    prefix; ``overwrote`` tells whether it existed before this run.  Returns the stored
    receipts, which must exist before anything is archived.
    """
    pairs = chosen.select(F.col("object_key").alias("source_key"),
                          rebase("object_key", INBOX_PREFIX, LANDING_PREFIX).alias("target_key"))
    plan = _plan(pairs, store_root, f"{work_dir}/landing_plan")

    def copy_batches(batches):
        import pandas as pd
        filesystem, base = _filesystem(store_root)
        for pdf in batches:
            sizes = [_copy_or_keep(filesystem, f"{base}/{s}", f"{base}/{d}")
                     for s, d in zip(pdf["source_key"], pdf["target_key"])]
            yield pd.DataFrame({"source_key": pdf["source_key"], "landed_key": pdf["target_key"],
                                "size_bytes": pd.Series(sizes, dtype="int64"),
                                "overwrote": pdf["target_there"].astype("bool")})

    return store_receipts(_spread(plan).mapInPandas(copy_batches, RECEIPT_SCHEMA),
                          f"{work_dir}/receipts")


def store_receipts(receipts: DataFrame, path: str) -> DataFrame:
    """Write the receipts (running the copies) and return the stored table."""
    receipts.write.mode("overwrite").parquet(path)
    return receipts.sparkSession.read.parquet(path)


def archive_files(receipts: DataFrame, store_root: str, work_dir: str) -> DataFrame:
    """Copy each received inbox file to the archive prefix.

    Returns the stored rows (source_key, archive_key, replaced), ``replaced`` telling
    whether the archive key existed before this run.  Once these rows are stored, the
    originals may be removed from the inbox.
    """
    pairs = receipts.select("source_key",
                            rebase("source_key", INBOX_PREFIX, ARCHIVE_PREFIX).alias("target_key"))
    plan = _plan(pairs, store_root, f"{work_dir}/archive_plan")

    def archive_batches(batches):
        import pandas as pd
        filesystem, base = _filesystem(store_root)
        for pdf in batches:
            for s, a in zip(pdf["source_key"], pdf["target_key"]):
                _copy_or_keep(filesystem, f"{base}/{s}", f"{base}/{a}")
            yield pd.DataFrame({"source_key": pdf["source_key"], "archive_key": pdf["target_key"],
                                "replaced": pdf["target_there"].astype("bool")})

    return store_receipts(_spread(plan).mapInPandas(archive_batches, ARCHIVE_SCHEMA),
                          f"{work_dir}/archived")


def transfer_new_files(listing: DataFrame, store_root: str, cutoff: str,
                       work_dir: str) -> DataFrame:
    """Land and archive every inbox file newer than ``cutoff``; fail when there is none.

    Returns one row per file: source_key, landed_key, archive_key, size_bytes.  The
    originals stay in the inbox for the store's lifecycle rules or the caller to remove.
    """
    chosen = new_files(listing, cutoff)
    receipts = land_files(chosen, store_root, work_dir)
    if receipts.count() == 0:
        raise NoFilesCopied(f"no files were copied: nothing in {INBOX_PREFIX} is newer "
                            f"than {cutoff}")
    archived = archive_files(receipts, store_root, work_dir)
    return (receipts.join(archived.select("source_key", "archive_key"), "source_key")
            .select("source_key", "landed_key", "archive_key", "size_bytes"))

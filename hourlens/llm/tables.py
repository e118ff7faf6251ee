"""Intermediate tables and binary files in the shared work folder.

``stored`` cuts a plan's lineage by writing it as Parquet under the session's
``spark.checkpoint.dir`` and reading it back, so a lost executor costs a
re-read, not a recomputation.  ``output_file`` and ``input_file`` open binary
files from inside tasks on whatever storage the folder's address names.
"""

from __future__ import annotations

from pyarrow import fs as storage
from pyspark.sql import DataFrame, SparkSession

from hourlens.session import work_dir
from hourlens.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder of the shared work folder and read back."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus: ``doc_id, text, lang, source, n_chars``."""
    return read_table(spark, tables_dir, "documents")


def output_file(path: str):
    """A new binary file at ``path`` (a plain path or an address with a scheme)."""
    where, inner = storage.FileSystem.from_uri(path)
    where.create_dir(inner.rsplit("/", 1)[0], recursive=True)
    return where.open_output_stream(inner, compression=None)


def input_file(path: str):
    """The binary file at ``path``, open for reads at any position."""
    where, inner = storage.FileSystem.from_uri(path)
    return where.open_input_file(inner)


def files_below(folder: str) -> list[str]:
    """The data files in ``folder``, in the form that ``input_file`` takes; none if it doesn't exist."""
    where, inner = storage.FileSystem.from_uri(folder)
    scheme = folder[:len(folder) - len(inner)] if folder.endswith(inner) else ""
    found = where.get_file_info(storage.FileSelector(inner, allow_not_found=True))
    return [scheme + f.path for f in found if f.is_file and f.base_name[0] not in "._"]


def remove_folder(path: str) -> None:
    """Delete a folder that the caller has written itself and no longer needs."""
    where, inner = storage.FileSystem.from_uri(path)
    where.delete_dir(inner)

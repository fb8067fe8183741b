"""Write large numbers of text files to a local or mounted file system directly from Spark tasks.

Spark's writers access such file systems through Hadoop, which without its native library spawns a ``chmod`` process for
every folder, file and checksum file. The driver then commits the files by moving them one by one. Both steps take far
longer than writing a small file.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from marketgauge.runtime.files import Folder
from marketgauge.runtime.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Folders use Hive-style partition names, so that Spark's partition discovery can recover the keys.
NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"
UNSAFE_PATH_CHARS = re.compile(r"""[\x00-\x1F\x7F"#%'*/:=?\\{\[\]^]""")


def write_mounted_files(lines: DataFrame, folder: Folder, file_name: str) -> None:
    """Write the last column to one ``file_name`` per ``key=value`` folder, partitioning by the other columns.

    Keys must be integers or strings, and a file's lines must be contiguous within one Spark partition. Null lines are
    skipped. Each file is renamed into place once complete, so a retried task only replaces whole files.
    """
    if folder.exists():
        raise FileExistsError(folder.path)
    with folder.scratch() as scratch:
        output_dir = folder.mounted_path()
        staging_dir = scratch.mounted_path()

        def write_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for partition_path, chunks in groupby(
                _iter_partition_chunks(batches), itemgetter(0)
            ):
                staged = Path(staging_dir, uuid4().hex)
                target = Path(output_dir, partition_path, file_name)
                with staged.open("wb") as file:
                    file.writelines(data for _, data in chunks)
                target.parent.mkdir(parents=True, exist_ok=True)
                staged.replace(target)
            return iter(())

        lines.mapInArrow(write_batches, "nothing int").collect()
    folder.write_text("_SUCCESS", "")


def _iter_partition_chunks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, pa.Buffer]]:
    """Yield the partition path and encoded text of each run of lines with the same keys within a batch."""
    for batch in filter(len, batches):
        *keys, lines = batch.columns
        run_ends = sorted(
            {
                len(batch),
                *(
                    end
                    for key in keys
                    for end in pc.run_end_encode(key).run_ends.to_pylist()
                ),
            }
        )
        for start, end in zip([0, *run_ends], run_ends):
            dir_names = [
                _partition_dir_name(name, key[start].as_py())
                for name, key in zip(batch.schema.names, keys)
            ]
            yield "/".join(dir_names), _encode_lines(lines[start:end])


def _partition_dir_name(key: str, value: int | str | None) -> str:
    text = NULL_PARTITION_VALUE if value in (None, "") else str(value)
    return f"{key}=" + UNSAFE_PATH_CHARS.sub(
        lambda match: f"%{ord(match[0]):02X}", text
    )


def _encode_lines(lines: pa.Array) -> pa.Buffer:
    """Encode the non-null lines as a UTF-8 buffer, terminating each with a line feed."""
    lines = pa.concat_arrays([lines.drop_null(), pa.array([""], lines.type)])
    return pc.binary_join(
        pa.ListArray.from_arrays([0, len(lines)], lines), pa.scalar("\n", lines.type)
    )[0].as_buffer()

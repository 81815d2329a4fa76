"""Keep the cleaned-lines table current one export file at a time.

The table is stored as line state (see :mod:`tillroll.operators.line_state`)
split into monthly parts in a :class:`TableStore`. Applying a file adds its lines'
state and, in the same commit, records the file as applied; a stopped run resumes at
the first unapplied file and a file already applied is skipped, so reapplying changes
nothing. Readers merge what was added into the parts by the deduplication key, and
after the last file of a run it is merged for good: parts are rewritten once a run,
not once a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.operators.cleaning import prepare_lines
from tillroll.operators.ids import ranges_needed
from tillroll.operators.line_state import (STATE_COLUMNS, cleaned_from_state, line_state,
                                           merge_states, state_part)
from tillroll.schemas import LINE_KEY
from tillroll.sources.exports import FILE_PLACE, ExportLines
from tillroll.sources.scratch import materialize
from tillroll.sources.store import TableStore, default_store_root
from tillroll.sources.tables import Tables

_PART_PREFIX = "lines_"
_UNIT_PREFIX = "unit/"
_ADDED_PREFIX = "added/"


def _added(paths: dict[str, str]) -> dict[str, str]:
    """Names and folders of added state that is not in the monthly parts yet."""
    return {name: path for name, path in paths.items() if name.startswith(_ADDED_PREFIX) and path}


def _merged(states: DataFrame) -> DataFrame:
    """One row per line, cut into ranges first so that they are shuffled once and each part is written by few tasks."""
    return merge_states(states.repartitionByRange(ranges_needed(states), "part", *LINE_KEY))


class LineStateStore:
    """Cleaned-line state in monthly parts, plus the ids of applied units
    (export files or stream batches), published together."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.store = TableStore(spark, root)

    def applied(self, paths: dict[str, str] | None = None) -> set[str]:
        paths = self.store.current() if paths is None else paths
        return {name.removeprefix(_UNIT_PREFIX) for name in paths if name.startswith(_UNIT_PREFIX)}

    def _read_parts(self, paths: list[str]) -> DataFrame:
        """State rows of the given folders (the part is derived from the date)."""
        rows = self.spark.read.parquet(*paths).select(*[c for c in STATE_COLUMNS if c != "part"])
        return rows.withColumn("part", state_part(F.col("date")))

    def state(self, paths: dict[str, str] | None = None) -> DataFrame | None:
        """State rows of the current commit, or of the given name -> folder map."""
        paths = self.store.current() if paths is None else paths
        parts = [p for n, p in paths.items() if n.startswith(_PART_PREFIX)]
        added = _added(paths)
        if not parts and not added:
            return None
        rows = self._read_parts([*parts, *added.values()])
        return _merged(rows) if added else rows

    def cleaned_at(self, paths: dict[str, str]) -> DataFrame:
        """The cleaned-lines table as of a name -> folder map (an empty table before any)."""
        state = self.state(paths)
        if state is None:
            state = self.spark.createDataFrame([], line_state_schema(self.spark))
        return cleaned_from_state(state)

    def apply(self, unit_id: str, prepared_lines: DataFrame | None, derived=None) -> bool:
        """Merge prepared lines (None: no lines) as unit ``unit_id``; False when already applied.

        ``derived(before, after, partial)`` may return further tables computed
        from the state before and after the merge (name -> folder maps) and the
        merged unit's own state; they are published in the same commit.
        """
        paths = self.store.current()
        unit = {_UNIT_PREFIX + unit_id: ""}  # the commit itself records the unit
        if unit.keys() <= paths.keys():
            return False
        if prepared_lines is None:
            self.store.publish({}, written=unit)
            return True
        partial = materialize(line_state(prepared_lines.repartition(ranges_needed(prepared_lines), *LINE_KEY)), "unit")
        written = self._merge(partial, paths)
        tables = derived(paths, {**paths, **written}, partial) if derived is not None else {}
        self.store.publish(tables, written=written | unit)
        return True

    def _merge(self, new: DataFrame, paths: dict[str, str]) -> dict[str, str]:
        """Write the parts that ``new`` touches with its rows merged in; return their names and folders."""
        touched = [r["part"] for r in new.select("part").distinct().collect()]
        existing = [paths[_PART_PREFIX + p] for p in touched if _PART_PREFIX + p in paths]
        rows = self._read_parts(existing).unionByName(new) if existing else new
        folder = self.store.new_folder("lines")
        _merged(rows).write.mode("errorifexists").partitionBy("part").parquet(folder)
        return {_PART_PREFIX + p: f"{folder}/part={p}" for p in touched}

    def add(self, units: dict[int, str], lines: DataFrame) -> None:
        """Apply units one after another, a commit each.

        ``units`` has the id of the unit at each place, ``lines`` all their raw lines with
        their place in ``FILE_PLACE``. The state of all is written in one go.
        """
        folder = self.store.new_folder("added")
        cut = prepare_lines(lines, FILE_PLACE).repartitionByRange(ranges_needed(lines), FILE_PLACE, *LINE_KEY)
        line_state(cut, FILE_PLACE).write.partitionBy(FILE_PLACE).parquet(folder)
        schema = f"{FILE_PLACE} int"
        filled = {r[0] for r in self.spark.read.schema(schema).parquet(folder).distinct().collect()}
        for place, unit_id in units.items():
            own = {_ADDED_PREFIX + unit_id: f"{folder}/{FILE_PLACE}={place}"} if place in filled else {}
            self.store.publish({}, written={_UNIT_PREFIX + unit_id: ""} | own)

    def merge_added(self) -> None:
        """Merge what :meth:`add` has added into the monthly parts. The table stays the same."""
        paths = self.store.current()
        added = _added(paths)
        if added:
            written = self._merge(self._read_parts(list(added.values())), paths)
            self.store.publish({}, written=written | dict.fromkeys(added, ""))

    def cleaned(self) -> DataFrame:
        return self.cleaned_at(self.store.current())


def line_state_schema(spark: SparkSession) -> T.StructType:
    from tillroll import schemas
    empty = spark.createDataFrame([], schemas.POS_LINES)
    return line_state(prepare_lines(empty)).schema


def incremental_pos_merge(spark: SparkSession, tables_dir: str,
                          store_root: str | None = None) -> DataFrame:
    """Apply every export file in (exported_at, file_id) order to the stored
    cleaned lines and return the resulting table."""
    tables = Tables(spark, tables_dir)
    root = store_root or default_store_root(spark, "incremental_lines", tables_dir)
    lines = ExportLines(tables.pos_lines, tables.export_files)
    units = {f"file:{file_id}:{lines.content(name)}": (file_id, name) for file_id, name in lines.listed()}
    generation = 0
    while True:  # a state that holds a file with other lines than it has now is passed over
        state = LineStateStore(spark, f"{root}/g{generation}")
        done = state.applied()
        if done <= units.keys():
            break
        generation += 1
    ids, names = {units[u][0] for u in done}, {units[u][1] for u in done}
    todo, own = lines.after(ids, names)
    if todo:
        state.add({place: f"file:{file_id}:{lines.content(name)}" for place, file_id, name in todo}, own)
    state.merge_added()
    return state.cleaned()

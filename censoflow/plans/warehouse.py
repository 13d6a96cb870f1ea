"""Staging and model tables in the Spark catalog, and the jobs that fill them.

Two namespaces hold the tables: ``staging`` (text copies of the census
files, partitioned by the year they were loaded for) and ``analytics`` (the
star schema, partitioned by census year, plus the code lookups and the
metric views).

Every table and view has a small record in the warehouse's own storage: its
columns, and the folder that holds each year.  New rows, of however many years,
go to a folder of their own; the replaced record then switches all of them at
once.  A job that stops before has changed nothing.  One that stops after has
only left the session's catalog behind, and the next use of the warehouse, in
this session or any other, brings that up to date from the records.
"""

from __future__ import annotations

import json
import re
import uuid
import zlib
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from censoflow.config import LOOKUPS, TableMapping
from censoflow.operators.keys import (
    assign_surrogate_keys,
    assign_surrogate_keys_counted,
    current_max_key,
    natural_key_violations,
    require_no_violations,
)
from censoflow.session import checkpoint_dir
from censoflow.sources import storage

# Partition column of staging tables: the census year a load was made for.
LOAD_YEAR = "load_year"


TABLES_AT_ONCE = 4


def escape(text: str) -> str:
    """Text inside quotes in SQL."""
    return text.replace("\\", "\\\\").replace("'", "\\'")


def q(name: str) -> str:
    """Quote an identifier for SQL."""
    return "`" + name.replace("`", "``") + "`"


def catalog_name(table: str) -> str:
    """The name under which the catalog shows a table.  It takes only ASCII
    letters, digits and ``_``; a table with others, such as ``escola.csv``,
    gets ``_`` for each of them and a checksum of its name."""
    plain = re.sub(r"\W", "_", table, flags=re.ASCII)
    return table if plain == table else f"{plain}_{zlib.crc32(table.encode()):08x}"


VERSION = "censoflow.version"  # table property: the record that the catalog shows


@dataclass
class Warehouse:
    """The two namespaces of a census warehouse under one storage folder."""

    spark: SparkSession
    location: str
    staging: str = "staging"
    analytics: str = "analytics"

    @classmethod
    def reopen(cls, spark: SparkSession, location: str) -> Warehouse:
        """The warehouse stored at ``location``, with all its tables, years,
        lookups and views."""
        names = cls(spark, location)._read_json("namespaces.json")
        if names is None:
            raise ValueError(f"no warehouse is stored at {location}")
        warehouse = cls(spark, location, **names)
        warehouse.ensure_namespaces()
        return warehouse

    def ensure_namespaces(self) -> None:
        """Create the namespaces where absent, and bring the session's catalog
        up to date with the stored records."""
        names = {"staging": self.staging, "analytics": self.analytics}
        if self._read_json("namespaces.json") != names:
            self._write_json("namespaces.json", names)
        views = []
        for db in names.values():
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {q(db)} LOCATION '{self._folder()}/{db}.db'")
            for file in storage.list_level(self._folder(), f"records/{db}"):
                table = unquote(file.rsplit("/", 1)[1].removesuffix(".json"))
                record = self._read_json(file)
                if "view" in record:
                    views.append((db, table, record))
                elif not record.get("dropped"):
                    self._show(db, table, record)
        for view in views:
            self._show(*view)

    def reset(self) -> None:
        """Drop both namespaces and everything in them."""
        for db in (self.staging, self.analytics):
            for file in storage.list_level(self._folder(), f"records/{db}"):
                self._write_json(file, {"dropped": True})
            self.spark.sql(f"DROP DATABASE IF EXISTS {q(db)} CASCADE")

    def name(self, db: str, table: str) -> str:
        return f"{q(db)}.{q(catalog_name(table))}"

    def exists(self, db: str, table: str) -> bool:
        return self.spark.catalog.tableExists(self.name(db, table))

    def table(self, db: str, table: str) -> DataFrame:
        return self.spark.table(self.name(db, table))

    # --- stored records -------------------------------------------------------

    def _folder(self) -> str:
        return self.location.rstrip("/")

    def _read_json(self, path: str) -> dict | None:
        uri = storage.join(self.location, path)
        if not storage.exists(uri):
            return None
        with storage.open_input(uri) as file:
            return json.loads(file.read())

    def _write_json(self, path: str, value: dict) -> None:
        storage.write_atomically(storage.join(self.location, path), [json.dumps(value).encode()])

    def _record(self, db: str, table: str) -> dict | None:
        record = self._read_json(f"records/{db}/{quote(table, safe='')}.json")
        return None if record is None or record.get("dropped") else record

    def _commit(self, db: str, table: str, record: dict) -> None:
        """Store a record, which makes its change, and show it in the catalog."""
        record = record | {"version": uuid.uuid4().hex}
        self._write_json(f"records/{db}/{quote(table, safe='')}.json", record)
        self._show(db, table, record)

    def _show(self, db: str, table: str, record: dict) -> None:
        """Make the session's catalog show what a record says."""
        full, sql = self.name(db, table), self.spark.sql
        known = self.exists(db, table)
        if known:
            shown = {r["key"]: r["value"] for r in sql(f"SHOW TBLPROPERTIES {full}").collect()}
            if shown.get(VERSION) == record["version"]:
                return
        version = f"('{VERSION}' = '{record['version']}')"
        if "view" in record:
            if known:
                sql(f"DROP VIEW {full}")
            sql(f"CREATE VIEW {full} {record['columns']} COMMENT '{escape(record['comment'])}' TBLPROPERTIES {version} AS {record['view']}")
            return
        if "folders" not in record:
            if known:
                sql(f"ALTER TABLE {full} SET LOCATION '{record['folder']}'")
            else:
                sql(f"CREATE TABLE {full} ({record['columns']}) USING parquet LOCATION '{record['folder']}'")
        else:
            by, columns = record["by"], record["columns"]
            if not known:
                fields = ", ".join(f"{q(c)} {t}" for c, t in [*columns, (by, "STRING")])
                sql(f"CREATE TABLE {full} ({fields}) USING parquet PARTITIONED BY ({q(by)}) LOCATION '{record['base']}'")
            new = [f"{q(c)} {t}" for c, t in columns if c not in self.table(db, table).columns]
            if new:
                sql(f"ALTER TABLE {full} ADD COLUMNS ({', '.join(new)})")
            shown = {unquote(r[0].split("=", 1)[1]) for r in sql(f"SHOW PARTITIONS {full}").collect()}
            part = lambda value: f"PARTITION ({q(by)} = '{escape(value)}')"
            for value in shown - set(record["folders"]):
                sql(f"ALTER TABLE {full} DROP IF EXISTS {part(value)}")
            added = [v for v in record["folders"] if v not in shown]
            if added:
                sql(f"ALTER TABLE {full} ADD IF NOT EXISTS " + " ".join(f"{part(v)} LOCATION '{record['folders'][v]}'" for v in added))
            for value in record.get("changed", record["folders"]) if shown else []:
                if value in shown and value in record["folders"]:
                    sql(f"ALTER TABLE {full} {part(value)} SET LOCATION '{record['folders'][value]}'")
        sql(f"ALTER TABLE {full} SET TBLPROPERTIES {version}")
        self.spark.catalog.refreshTable(full)

    def _new_folder(self, db: str, table: str) -> str:
        return f"{self._folder()}/{db}.versions/{catalog_name(table)}/{uuid.uuid4().hex}"

    # --- tables that are replaced by part or as a whole ---------------------------

    def create_partitioned(self, db: str, table: str, columns: list[tuple[str, str]], by: str) -> None:
        """A table without rows, partitioned by the text column ``by``; one that
        exists takes up the columns that it lacks."""
        record = self._record(db, table)
        if record is None:
            self._commit(db, table, {"columns": columns, "by": by, "base": self._new_folder(db, table), "folders": {}})
            return
        known = {c for c, _ in record["columns"]}
        new = [c for c in columns if c[0] not in known]
        if new:
            self._commit(db, table, record | {"columns": [*record["columns"], *new]})

    def replace_partitions(self, db: str, table: str, rows: DataFrame, values: Iterable[str] | None = None, notes: dict | None = None) -> None:
        """Make the partitions ``values`` hold exactly ``rows``, all at once; one
        without rows goes.  By default, the partitions that occur in ``rows`` are
        replaced.  A table has few partitions, one for each census year.
        ``notes`` are kept with the table and change together with its rows."""
        record = self._record(db, table)
        folder, by = self._new_folder(db, table), record["by"]
        # Rebalancing splits large years over tasks and gives small ones a single file.
        rows.select(*(c for c, _ in record["columns"]), by).hint("rebalance", F.col(by)).write.partitionBy(by).parquet(folder)
        found = {unquote(f.split("=", 1)[1]): f"{folder}/{f}" for f in storage.list_level(folder) if f.startswith(f"{by}=")}
        kept = {v: f for v, f in record["folders"].items() if v not in (found if values is None else set(values))}
        told = record.get("notes", {}) | (notes or {})
        self._commit(db, table, record | {"folders": kept | found, "changed": sorted(found), "notes": told})

    def partitions(self, db: str, table: str) -> set[str]:
        """The values that a table has partitions for."""
        return set((self._record(db, table) or {}).get("folders", {}))

    def notes(self, db: str, table: str) -> dict:
        """What :meth:`replace_partitions` and :meth:`note` were told to keep with a table."""
        return (self._record(db, table) or {}).get("notes", {})

    def note(self, db: str, table: str, notes: dict) -> None:
        """Keep ``notes`` with a partitioned table, whose rows stay as they are."""
        record = self._record(db, table)
        self._write_json(f"records/{db}/{quote(table, safe='')}.json", record | {"notes": record.get("notes", {}) | notes})

    def close(self) -> None:
        """Take the warehouse out of the session's catalog; what is stored stays,
        for :meth:`reopen`."""
        for db in (self.staging, self.analytics):
            self.spark.sql(f"DROP DATABASE IF EXISTS {q(db)} CASCADE")

    def replace_table(self, db: str, table: str, rows: DataFrame) -> None:
        """Make an unpartitioned table hold exactly ``rows``."""
        folder = self._new_folder(db, table)
        rows.write.parquet(folder)
        columns = ", ".join(f"{q(f.name)} {f.dataType.simpleString()}" for f in rows.schema.fields)
        self._commit(db, table, {"columns": columns, "folder": folder})

    def create_view(self, view: str, comment: str, columns: dict[str, str], select: str) -> None:
        """Replace a view of the analytics namespace; each column has a comment."""
        described = ", ".join(f"{q(c)} COMMENT '{escape(t)}'" for c, t in columns.items())
        self._commit(self.analytics, view, {"view": select, "columns": f"({described})", "comment": comment})

    # --- staging --------------------------------------------------------------

    def create_staging(self, table: str, columns: list[str]) -> None:
        """A staging table with these columns; one that exists takes up those
        that it lacks, which are NULL in the years it holds."""
        if LOAD_YEAR in columns:
            raise ValueError(f"staging column name {LOAD_YEAR} is reserved")
        self.create_partitioned(self.staging, table, [(c, "STRING") for c in columns], LOAD_YEAR)

    def staging_columns(self, table: str) -> list[str]:
        return [f.name for f in self.table(self.staging, table).schema.fields if f.name != LOAD_YEAR]

    def staging_table(self, table: str) -> DataFrame:
        """Staging rows without the load partition column."""
        return self.table(self.staging, table).drop(LOAD_YEAR)

    # --- model ----------------------------------------------------------------

    def create_model(self, mapping: TableMapping) -> None:
        year = mapping.target_year_column
        texts = [(c, "STRING") for c in mapping.target_columns if c != year]
        self.create_partitioned(self.analytics, mapping.target_table, [(mapping.key_column, "BIGINT"), *texts], year)

    def model_table(self, mapping: TableMapping) -> DataFrame:
        """A model table with the key first and the mapped columns in order."""
        return self.table(self.analytics, mapping.target_table).select(mapping.key_column, *mapping.target_columns)

    def replace_model_year(self, mapping: TableMapping, year: str, rows: DataFrame, key_gate: bool = False) -> int:
        """Replace one year of a model table with ``rows`` (mapped columns),
        giving them fresh keys above the table's current maximum.  Returns
        the number of rows written.

        With ``key_gate`` the write is refused, before anything changes, when
        a (year, school) key occurs in more than one row."""
        if key_gate:
            keys = [mapping.target_year_column, "id_escola"]
            require_no_violations(natural_key_violations(rows, keys), f"{mapping.target_table} {year}")
        existed = self.exists(self.analytics, mapping.target_table)
        self.create_model(mapping)
        current = current_max_key(self.table(self.analytics, mapping.target_table), mapping.key_column) if existed else 0
        keyed, n = assign_surrogate_keys_counted(rows, mapping.key_column, current)
        self.replace_partitions(self.analytics, mapping.target_table, keyed, [year])
        return n

    # --- lookups --------------------------------------------------------------

    def lookup_table(self, lookup_name: str) -> str:
        return f"dim_{lookup_name}"

    def write_lookup(self, lookup_name: str, rows: DataFrame) -> None:
        """Overwrite a lookup table with ``(sk, code, label)`` rows."""
        sk, code, label = f"sk_{lookup_name}", f"id_{lookup_name}", lookup_name
        out = rows.select(F.col("sk").alias(sk), F.col("code").alias(code), F.col("label").alias(label))
        self.replace_table(self.analytics, self.lookup_table(lookup_name), out)

    def read_lookup(self, lookup_name: str) -> DataFrame | None:
        table = self.lookup_table(lookup_name)
        if not self.exists(self.analytics, table):
            return None
        df = self.table(self.analytics, table)
        return df.select(
            F.lit(lookup_name).alias("lookup_name"),
            F.col(f"sk_{lookup_name}").alias("sk"),
            F.col(f"id_{lookup_name}").alias("code"),
            F.col(lookup_name).alias("label"),
        )


# --- lookups upsert ------------------------------------------------------------

def seed_lookups(spark: SparkSession) -> DataFrame:
    """The seed rows of both lookups: ``lookup_name, code, label``."""
    rows = [(name, code, label) for name, pairs in LOOKUPS.items() for code, label in pairs]
    return spark.createDataFrame(rows, "lookup_name string, code string, label string")


def upsert_lookup_rows(current: DataFrame, seed: DataFrame) -> DataFrame:
    """Merge seed labels into the current lookups by (lookup, code).

    Matched codes take the seed label and keep their key; new codes get keys
    above the lookup's largest; codes only in the current table stay.
    Current rows that are equal throughout count once; rows that give one code
    different keys or labels all stay, for the key check to find.
    """
    cur = current.select("lookup_name", "code", "sk", "label").distinct()
    merged = cur.alias("c").join(seed.alias("s"), ["lookup_name", "code"], "full_outer")
    base = merged.select(
        "lookup_name",
        "code",
        F.col("c.sk").alias("sk"),
        F.coalesce(F.col("s.label"), F.col("c.label")).alias("label"),
    )
    top = cur.groupBy("lookup_name").agg(F.max("sk").alias("_top"))
    fresh = base.where(F.col("sk").isNull()).join(top, "lookup_name", "left")
    w = Window.partitionBy("lookup_name").orderBy("code")
    fresh = fresh.select(
        "lookup_name", "code", (F.coalesce(F.col("_top"), F.lit(0)) + F.row_number().over(w)).cast("bigint").alias("sk"), "label"
    )
    return base.where(F.col("sk").isNotNull()).unionByName(fresh)


def lookup_violations(lookups: DataFrame) -> DataFrame:
    """Codes or keys repeated within a lookup, and NULL codes, keys or
    labels: one row per problem, checked in a single pass."""
    dup_code = lookups.groupBy("lookup_name", "code").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1")
    dup_sk = lookups.groupBy("lookup_name", "sk").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1")
    nulls = lookups.where(F.col("code").isNull() | F.col("sk").isNull() | F.col("label").isNull())
    return (
        dup_code.select(F.lit("duplicate_code").alias("problem"), "lookup_name", F.col("code").alias("value"))
        .unionByName(dup_sk.select(F.lit("duplicate_key").alias("problem"), "lookup_name", F.col("sk").cast("string").alias("value")))
        .unionByName(nulls.select(F.lit("null_value").alias("problem"), "lookup_name", F.col("code").alias("value")))
    )


def upsert_lookups(warehouse: Warehouse, current: DataFrame | None = None) -> DataFrame:
    """Seed both lookups into the warehouse and return their rows.

    ``current`` is the lookups' present state (``lookup_name, sk, code,
    label``); by default the warehouse's own lookup tables.  Keys are checked
    before anything is written.
    """
    spark = warehouse.spark
    warehouse.ensure_namespaces()
    if current is None:
        parts = [warehouse.read_lookup(n) for n in LOOKUPS]
        parts = [p for p in parts if p is not None]
        current = parts[0] if parts else spark.createDataFrame([], "lookup_name string, sk bigint, code string, label string")
        for p in parts[1:]:
            current = current.unionByName(p)
    merged = upsert_lookup_rows(current, seed_lookups(spark))
    checkpoint_dir(spark)
    merged = merged.checkpoint(eager=True)
    require_no_violations(lookup_violations(merged), "lookups")
    for name in LOOKUPS:
        warehouse.write_lookup(name, merged.where(F.col("lookup_name") == name))
    parts = [warehouse.read_lookup(n) for n in LOOKUPS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("lookup_name", "code", "sk", "label")


def lookup_label_drift(current: DataFrame) -> DataFrame:
    """Codes whose label in ``current`` is not the seeded one, by exact text."""
    seed = seed_lookups(current.sparkSession).withColumnRenamed("label", "seed_label")
    both = current.withColumnRenamed("label", "current_label").join(seed, ["lookup_name", "code"])
    return both.where(~F.col("current_label").eqNullSafe(F.col("seed_label"))).select("lookup_name", "code", "sk", "current_label", "seed_label")


# --- model transforms -----------------------------------------------------------

def project_year(staging: DataFrame, mapping: TableMapping, year: str) -> DataFrame:
    """Staging rows whose year column equals the text ``year`` (pruned to
    that partition when the staging table is partitioned by it), renamed
    and ordered by the mapping; repeats kept."""
    return staging.where(F.col(mapping.year_column) == F.lit(str(year))).select(
        *[F.col(src).alias(dst) for src, dst in mapping.columns]
    )


def transform_year(
    warehouse: Warehouse, staging: dict[str, DataFrame], mappings: tuple[TableMapping, ...], year: str,
    current_lookups: DataFrame | None = None, key_gate: tuple[str, ...] = (),
) -> DataFrame:
    """Seed the lookups, then rebuild year ``year`` of every model table
    from staging, in mapping order.  One row per target: ``target_table``,
    ``rows_for_year`` and ``column_count`` (key included).

    Targets named in ``key_gate`` are written only when their (year,
    school) keys are unique."""
    spark = warehouse.spark
    warehouse.ensure_namespaces()
    upsert_lookups(warehouse, current_lookups)

    def build(m: TableMapping) -> tuple[str, int, int]:
        rows = project_year(staging[m.source_table], m, year)
        n = warehouse.replace_model_year(m, str(year), rows, key_gate=m.target_table in key_gate)
        return m.target_table, n, len(m.columns) + 1

    with ThreadPoolExecutor(TABLES_AT_ONCE) as pool:  # each thread only waits for its table's Spark jobs
        results = list(pool.map(build, (m for m in mappings if m.source_table in staging)))
    return spark.createDataFrame(results, "target_table string, rows_for_year bigint, column_count int")


def backfill_model_years(
    warehouse: Warehouse, staging: dict[str, DataFrame], mappings: tuple[TableMapping, ...]
) -> DataFrame:
    """Rebuild every year of every model table from staging, oldest first.

    All years of a table are keyed and written in one job: keys continue
    from the table's maximum and every year present in the input replaces
    its partition at commit.  One row per (target_table, ano_censo).
    """
    warehouse.ensure_namespaces()
    for m in mappings:
        if m.source_table not in staging:
            continue
        warehouse.create_model(m)
        src = staging[m.source_table]
        rows = src.where(F.col(m.year_column).isNotNull()).select(*[F.col(s).alias(d) for s, d in m.columns])
        target = warehouse.table(warehouse.analytics, m.target_table)
        keyed = assign_surrogate_keys(rows, m.key_column, current_max_key(target, m.key_column))
        warehouse.replace_partitions(warehouse.analytics, m.target_table, keyed)
    frames = []
    for m in mappings:
        if m.source_table not in staging:
            continue
        t = warehouse.table(warehouse.analytics, m.target_table)
        frames.append(
            t.groupBy(F.col(m.target_year_column).alias("ano_censo")).agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(m.target_table).alias("target_table"), "ano_censo", "rows")
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# --- merge on the business key --------------------------------------------------

def merge_by_business_key(
    warehouse: Warehouse, mapping: TableMapping, source: DataFrame, keys: list[str], rejects_table: str | None = None
) -> DataFrame:
    """Merge mapped rows into a model table on a business key.

    Exact repeated source rows count once.  Keys whose source rows still
    differ are rejected: written with their rows to ``rejects_table``, where
    they replace those of the same years, and left as the target had them.  A matched key takes the source values and
    keeps its surrogate key; a new key is inserted with a fresh key above
    the table's maximum; target keys absent from the source stay.  Only the
    partitions (years) present in the source are rewritten.
    """
    spark = warehouse.spark
    warehouse.ensure_namespaces()
    warehouse.create_model(mapping)
    key_col = mapping.key_column
    ycol = mapping.target_year_column
    cols = mapping.target_columns
    distinct = source.select(*cols).distinct()
    # Versions per key, NULL key parts grouping together; repeats are gone
    # after the distinct, so a key's partition holds only its differing rows.
    tagged = distinct.withColumn("_versions", F.count(F.lit(1)).over(Window.partitionBy(*keys)))
    rejected = tagged.where(F.col("_versions") > 1).drop("_versions")
    accepted = tagged.where(F.col("_versions") == 1).drop("_versions")
    rejects_name = rejects_table or f"{mapping.target_table}_rejects"
    warehouse.create_partitioned(warehouse.analytics, rejects_name, [(c, "STRING") for c in cols if c != ycol], ycol)
    loaded = [r[0] for r in source.where(F.col(ycol).isNotNull()).select(ycol).distinct().collect()]
    warehouse.replace_partitions(warehouse.analytics, rejects_name, rejected.where(F.col(ycol).isNotNull()), loaded)

    target = warehouse.model_table(mapping)
    years = source.select(F.col(ycol)).distinct()
    target_years = target.join(years, ycol, "left_semi")
    src_flagged = accepted.withColumn("_in_src", F.lit(True))
    # Keys match NULL-safely, so a NULL key part merges like any other value.
    on = [F.col(f"t.{k}").eqNullSafe(F.col(f"s.{k}")) for k in keys]
    joined = target_years.alias("t").join(src_flagged.alias("s"), on, "full_outer")
    # A key present in the accepted source takes its values, NULLs included;
    # any other target row keeps its own.
    values = [
        F.when(F.col("s._in_src").isNotNull(), F.col(f"s.{k}")).otherwise(F.col(f"t.{k}")).alias(k)
        for k in cols
    ]
    merged = joined.select(F.col(f"t.{key_col}").alias(key_col), *values)
    checkpoint_dir(spark)
    merged = merged.checkpoint(eager=True)
    existing = merged.where(F.col(key_col).isNotNull())
    new_rows = merged.where(F.col(key_col).isNull()).drop(key_col)
    top = current_max_key(warehouse.table(warehouse.analytics, mapping.target_table), key_col)
    inserted = assign_surrogate_keys(new_rows, key_col, top)
    result = existing.unionByName(inserted.select(key_col, *cols))
    result = result.checkpoint(eager=True)
    warehouse.replace_partitions(warehouse.analytics, mapping.target_table, result)
    return warehouse.model_table(mapping)

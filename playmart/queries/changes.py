"""Upsert, reload and maintenance queries, each run on a copy of the prior star schema."""

from pyspark.sql import DataFrame, SparkSession

from playmart.functions.ordering import descending_sort_key
from playmart.operators.frames import report_frame
from playmart.operators.joins import lookup_join
from playmart.plans import maintenance
from playmart.plans.key_repair import enforce_keys
from playmart.plans.table_loads import DIMENSIONS, load_dimension, load_fact
from playmart.queries import sql_parts as sql
from playmart.queries.dataset import PRIOR_STAR, TYPED_TABLES, Dataset
from playmart.queries.star import SONGS_SQL, USERS_SQL, artists_sql
from playmart.schemas import ARTISTS, SONGPLAYS, SONGS, STAR, USERS
from playmart.session import map_concurrently
from playmart.specs import TableSpec
from playmart.star.dimensions import dim_artists, dim_songs, dim_users
from playmart.star.wide import read_wide_plays
from playmart.storage import changes
from playmart.storage.database import Database
from playmart.storage.layout import bucket_number

_ROW_COUNT_COLUMNS = {"rows_before": "bigint", "rows_after": "bigint"}


def insert_new_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert catalog songs, skipping existing IDs, and return the songs table."""
    data = Dataset(spark, data_dir)
    db = data.working_copy(SONGS)
    changes.insert_ignore(db, SONGS, dim_songs(data.records))
    return db.table(SONGS.name)


SONGS_AFTER_INSERT_SQL = f"FROM prior_songs UNION ALL FROM ({SONGS_SQL}) ANTI JOIN prior_songs USING (song_id)"


def upsert_user_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert users from the event log, updating only ``level`` for existing users, and return the users table."""
    data = Dataset(spark, data_dir)
    db = data.working_copy(USERS)
    changes.upsert_columns(db, USERS, dim_users(data.events), update=["level"])
    return db.table(USERS.name)


USERS_AFTER_UPSERT_SQL = f"""
WITH incoming AS ({USERS_SQL})
SELECT known.* REPLACE (coalesce(incoming.level, known.level) AS level)
FROM prior_users AS known LEFT JOIN incoming ON incoming.user_id = known.user_id
UNION ALL FROM incoming ANTI JOIN prior_users USING (user_id)
"""


def replace_artist_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert full rows from each artist's record with the latest year and return the artists table."""
    data = Dataset(spark, data_dir)
    db = data.working_copy(ARTISTS)
    changes.upsert_rows(
        db, ARTISTS, dim_artists(data.records, prefer=descending_sort_key("year"))
    )
    return db.table(ARTISTS.name)


ARTISTS_AFTER_UPSERT_SQL = f"""
WITH incoming AS ({artists_sql(prefer="year DESC, ")})
FROM prior_artists ANTI JOIN incoming USING (artist_id) UNION ALL FROM incoming
"""


def replace_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dimension's row count before and after a full reload; the time table does not exist beforehand."""
    data = Dataset(spark, data_dir)
    db = data.working_copy(USERS, SONGS, ARTISTS)
    events = data.clean_events
    records = data.clean_records
    results = map_concurrently(
        spark,
        lambda name: load_dimension(db, name, events, records, "replace"),
        DIMENSIONS,
    )
    return report_frame(spark, {"table_name": "string", **_ROW_COUNT_COLUMNS}, results)


REPLACED_DIMENSION_SIZES_SQL = f"""
WITH {sql.dimension_ctes(sql.CLEAN_EVENTS, sql.CLEAN_RECORDS)}
SELECT 'time' AS table_name, NULL::BIGINT AS rows_before, count(*) AS rows_after FROM new_time UNION ALL
SELECT 'users', (SELECT count(*) FROM prior_users), count(*) FROM new_users UNION ALL
SELECT 'songs', (SELECT count(*) FROM prior_songs), count(*) FROM new_songs UNION ALL
SELECT 'artists', (SELECT count(*) FROM prior_artists), count(*) FROM new_artists
"""


def load_fact_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fact table row counts before and after three independent loads: append, replace and missing table."""
    data = Dataset(spark, data_dir)
    events = data.clean_events
    records = data.clean_records

    def run_scenario(scenario: str) -> tuple:
        db, mode = (
            (data.working_copy(), "append")
            if scenario == "missing"
            else (data.working_copy(SONGPLAYS), scenario)
        )
        result = load_fact(db, events, records, mode)
        return (
            scenario,
            result.rows_after is not None,
            result.rows_before,
            result.rows_after,
        )

    results = map_concurrently(spark, run_scenario, ["append", "replace", "missing"])
    return report_frame(
        spark,
        {"load_mode": "string", "loaded": "boolean", **_ROW_COUNT_COLUMNS},
        results,
    )


FACT_SIZES_BY_MODE_SQL = f"""
WITH sizes AS (
    SELECT (SELECT count(*) FROM prior_songplays) AS known, count(*) AS added
    FROM {sql.build_fact(sql.CLEAN_EVENTS, sql.CLEAN_RECORDS, "true")})
SELECT 'append' AS load_mode, true AS loaded, known AS rows_before, known + added AS rows_after FROM sizes UNION ALL
SELECT 'replace', true, known, added FROM sizes UNION ALL
SELECT 'missing', false, NULL, NULL
"""


def remove_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact duplicates from songs, users and artists, and return the artists table."""
    db = Dataset(spark, data_dir).working_copy(SONGS, USERS, ARTISTS)
    maintenance.remove_duplicates(db)
    return db.table(ARTISTS.name)


def _deduplicate_sql(table: str, key: str) -> str:
    return f"SELECT DISTINCT * FROM {table} WHERE {key} IS NOT NULL UNION ALL FROM {table} WHERE {key} IS NULL"


DEDUPLICATED_ARTISTS_SQL = _deduplicate_sql("prior_artists", "artist_id")


def duplicates_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts for songs, users and artists before and after :func:`remove_duplicates`."""
    results = maintenance.remove_duplicates(
        Dataset(spark, data_dir).working_copy(SONGS, USERS, ARTISTS)
    )
    return report_frame(
        spark,
        {"table_name": "string", **_ROW_COUNT_COLUMNS, "rows_removed": "bigint"},
        results,
    )


REMOVED_DUPLICATE_COUNTS_SQL = " UNION ALL ".join(f"""
    SELECT '{spec.name}' AS table_name, *, rows_before - rows_after AS rows_removed FROM (
        SELECT (SELECT count(*) FROM prior_{spec.name}) AS rows_before, count(*) AS rows_after
        FROM ({_deduplicate_sql(f"prior_{spec.name}", *spec.key)}))
    """ for spec in (SONGS, USERS, ARTISTS))


def redelivered_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored songs whose IDs are in the incoming catalog, which :func:`delete_redelivered_songs` deletes."""
    data = Dataset(spark, data_dir)
    return lookup_join(data.prior(SONGS.name), data.records, SONGS.key, "semi")


REDELIVERED_SONGS_SQL = (
    "FROM prior_songs WHERE song_id IN (SELECT song_id FROM song_records)"
)


def delete_redelivered_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete songs whose IDs are in the incoming catalog and return the songs table."""
    data = Dataset(spark, data_dir)
    db = data.working_copy(SONGS)
    changes.delete_keys(db, SONGS, data.records)
    return db.table(SONGS.name)


SONGS_AFTER_DELETE_SQL = "FROM prior_songs ANTI JOIN song_records USING (song_id)"


def repair_doubled_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate plays loaded by a rerun and return the fact table."""
    db = Dataset(spark, data_dir).working_copy(SONGPLAYS)
    maintenance.deduplicate_plays(db)
    return db.table(SONGPLAYS.name)


REPAIRED_FACT_SQL = f"FROM prior_songplays {sql.first_by('start_time, user_id, session_id, song_id', 'songplay_id')}"


def cluster_star_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the star schema tables by key and return the fact table with each row's bucket as ``slice_no``."""
    db = Dataset(spark, data_dir).working_copy(*STAR)
    maintenance.cluster_star(db)
    return db.table(SONGPLAYS.name).withColumn("slice_no", bucket_number())


def clustered_star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join plays to their dimensions, bucketing the fact table by song to avoid a shuffle in the songs join."""
    data = Dataset(spark, data_dir)
    db = Database.scratch(spark)
    map_concurrently(
        spark, lambda spec: db.replace(spec, data.prior(spec.name)), STAR.clustered()
    )
    return read_wide_plays(db)


def enforce_star_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enforce the star schema's not-null and key constraints and return row counts by table, key and outcome."""
    data = Dataset(spark, data_dir)
    db = Database.scratch(spark)
    map_concurrently(spark, lambda spec: db.replace(spec, data.read(spec)), PRIOR_STAR)
    return enforce_keys(db, PRIOR_STAR)


def _required_not_null_sql(spec: TableSpec) -> str:
    return " AND ".join(f"{column} IS NOT NULL" for column in spec.required)


def _key_outcomes_sql(spec: TableSpec, orphaned: str = "false") -> str:
    (key,) = spec.key
    return f"""
    SELECT '{spec.name}' AS table_name, {f"epoch_us({key})" if key == "start_time" else key}::VARCHAR AS key_value,
           CASE WHEN NOT ({_required_not_null_sql(spec)}) THEN 'null_value'
                WHEN row_number() OVER (PARTITION BY {key}, {_required_not_null_sql(spec)}) > 1 THEN 'repeated_key'
                WHEN {orphaned} THEN 'orphan' ELSE 'kept' END AS outcome, *
    FROM {spec.name}"""


_ORPHAN_CONDITION = " OR ".join(
    f"{spec.key[0]} NOT IN (SELECT {spec.key[0]} FROM {spec.name} WHERE {_required_not_null_sql(spec)})"
    for spec in (PRIOR_STAR.users, PRIOR_STAR.songs, PRIOR_STAR.artists)
)

KEY_OUTCOMES_SQL = f"""
WITH plays AS ({_key_outcomes_sql(PRIOR_STAR.songplays, _ORPHAN_CONDITION)})
SELECT table_name, key_value, outcome, count(*) AS row_count FROM (
    FROM plays UNION ALL BY NAME {" UNION ALL BY NAME ".join(map(_key_outcomes_sql, PRIOR_STAR.dimensions))}
    UNION ALL BY NAME
    SELECT DISTINCT 'prior_time' AS table_name, epoch_us(start_time)::VARCHAR AS key_value, 'added' AS outcome
    FROM plays ANTI JOIN prior_time USING (start_time) WHERE plays.outcome = 'kept')
GROUP BY ALL
"""

_CLONED_TABLES = (PRIOR_STAR.songs, PRIOR_STAR.users, PRIOR_STAR.artists)


def clone_empty_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy duplicate-key rows into empty clones of three dimensions and return each clone's schema and row counts."""
    data = Dataset(spark, data_dir)
    db = Database.scratch(spark)

    def clone_and_populate(spec: TableSpec) -> tuple:
        db.replace(spec, data.read(spec))
        clone = db.clone_empty(spec.name, f"new_{spec.name}").name
        rows_before = db.count(clone)
        maintenance.copy_duplicate_key_rows(db, spec.name, clone)
        column_names, column_types = zip(*db.table(clone).dtypes)
        return (
            clone,
            ",".join(column_names),
            ",".join(column_types),
            rows_before,
            db.count(clone),
            db.count(spec.name),
        )

    metadata_columns = dict.fromkeys(
        ("clone_name", "column_names", "column_types"), "string"
    )
    results = map_concurrently(spark, clone_and_populate, _CLONED_TABLES)
    return report_frame(
        spark,
        {**metadata_columns, **_ROW_COUNT_COLUMNS, "source_rows": "bigint"},
        results,
    )


CLONE_SIZES_SQL = " UNION ALL ".join(f"""
    SELECT 'new_{spec.name}' AS clone_name, string_agg(column_name, ',') AS column_names,
           string_agg(lower(column_type).replace('varchar', 'string').replace('integer', 'int'), ',') AS column_types,
           0::BIGINT AS rows_before,
           (SELECT count(*) FROM (SELECT DISTINCT * FROM {spec.name}
                                  QUALIFY count({spec.key[0]}) OVER (PARTITION BY {spec.key[0]}) > 1)) AS rows_after,
           (SELECT count(*) FROM {spec.name}) AS source_rows
    FROM (DESCRIBE {spec.name})
    """ for spec in _CLONED_TABLES)


def reset_star_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reset the star schema, excluding staging, and return each table's before/after row counts and final columns."""
    data = Dataset(spark, data_dir)
    db = Database.scratch(spark)
    map_concurrently(
        spark, lambda spec: db.replace(spec, data.read(spec)), TYPED_TABLES
    )
    tables = [spec.name for spec in TYPED_TABLES]
    counts_before = map_concurrently(spark, db.count, tables)
    maintenance.reset_tables(db, include_staging=False, star=PRIOR_STAR)
    counts_after = map_concurrently(spark, db.count, tables)
    columns = [",".join(db.table(table).columns) for table in tables]
    report_schema = {
        "table_name": "string",
        **_ROW_COUNT_COLUMNS,
        "column_names": "string",
    }
    return report_frame(
        spark, report_schema, zip(tables, counts_before, counts_after, columns)
    )


SIZES_AROUND_RESET_SQL = " UNION ALL ".join(f"""
    SELECT '{spec.name}' AS table_name, count(*) AS rows_before, if({spec in PRIOR_STAR}, 0, count(*)) AS rows_after,
           (SELECT string_agg(column_name, ',') FROM (DESCRIBE {spec.name})) AS column_names
    FROM {spec.name}
    """ for spec in TYPED_TABLES)

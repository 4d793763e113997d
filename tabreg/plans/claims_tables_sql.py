"""Reference SQL (DuckDB dialect) stating what the claim-table jobs return.

Each constant is named for what it computes and is evaluated over views named
``claims_labeled``, ``claims_scoring``, ``column_roles`` and ``tuning_grid``.
The tests run them next to the Spark jobs and compare the results.
"""

def _long(table: str, pattern: str, include_nulls: bool = False, keep: str = "", cast: str = "",
          name: str = "column_name", value: str = "value") -> str:
    """Long layout (keep..., name, value) of the columns matching ``pattern``."""
    nulls = "INCLUDE NULLS " if include_nulls else ""
    keep_sql = (keep + ", ") if keep else ""
    return (f"(SELECT * FROM (SELECT {keep_sql}COLUMNS('{pattern}'){cast} FROM {table}) "
            f"UNPIVOT {nulls}({value} FOR {name} IN (COLUMNS('{pattern}'))))")


def _cat_long(table: str, include_nulls: bool = False, keep: str = "") -> str:
    return _long(table, "^cat[0-9]+$", include_nulls, keep)


# Model features of the claim tables: the categorical columns cat1..cat116 except
# the five high-cardinality ones, then the continuous columns cont1..cont14.
_EXCLUDED = ["cat109", "cat110", "cat112", "cat113", "cat116"]
_CAT_FEATURES = [f"cat{i}" for i in range(1, 117) if f"cat{i}" not in _EXCLUDED]
_CONTS = [f"cont{i}" for i in range(1, 15)]
# DuckDB's isnan() misses some stored NaN values here; the text form is reliable.
def _isnan(x: str) -> str:
    return f"(({x})::VARCHAR IN ('nan', '-nan'))"


_FEATURES_OK = "(" + " AND ".join(f"{c} IS NOT NULL" for c in _CAT_FEATURES + _CONTS) + ")"
_CONT_NOT_NAN = "(" + " AND ".join(f"NOT {_isnan(c)}" for c in _CONTS) + ")"

DOMINANT_VALUE_SHARE_SQL = f"""
WITH c AS (SELECT column_name, value, count(*) AS n FROM {_cat_long('claims_labeled')} GROUP BY ALL),
t AS (SELECT count(*) AS total FROM claims_labeled),
r AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) AS rk FROM c)
SELECT column_name, value AS top_value, n AS top_rows, n / total AS share FROM r, t WHERE rk = 1
"""

UNSEEN_CATEGORY_REPORT_SQL = f"""
SELECT column_name, value, count(*) AS scoring_rows FROM {_cat_long('claims_scoring')} s
WHERE NOT EXISTS (SELECT 1 FROM {_cat_long('claims_labeled')} l
                  WHERE l.column_name = s.column_name AND l.value = s.value)
GROUP BY ALL
"""

HIGH_CARDINALITY_CHECK_SQL = f"""
WITH u AS (SELECT * FROM {_cat_long('claims_labeled')} UNION ALL SELECT * FROM {_cat_long('claims_scoring')}),
d AS (SELECT column_name, count(DISTINCT value) AS distinct_values FROM u GROUP BY ALL)
SELECT column_name, distinct_values, distinct_values > 32 AS too_many,
       column_name NOT IN ('cat109', 'cat110', 'cat112', 'cat113', 'cat116') AS is_feature FROM d
"""


def _cont_profile(table: str) -> str:
    return f"""
SELECT '{table}' AS table_name, col_name,
       count(CASE WHEN NOT {_isnan('v')} THEN v END) AS "values",
       count(*) FILTER (WHERE v IS NULL) AS nulls, count(*) FILTER (WHERE {_isnan('v')}) AS nans,
       min(CASE WHEN NOT {_isnan('v')} THEN v END) AS min_value, max(CASE WHEN NOT {_isnan('v')} THEN v END) AS max_value,
       avg(CASE WHEN NOT {_isnan('v')} THEN v END) AS mean_value,
       stddev_pop(CASE WHEN NOT {_isnan('v')} THEN v END) AS stddev_pop
FROM {_long(table, "^cont[0-9]+$", True, name="col_name", value="v")}
GROUP BY ALL"""


CONTINUOUS_PROFILE_SQL = _cont_profile("claims_labeled") + "\nUNION ALL" + _cont_profile("claims_scoring")

LABEL_PROFILE_SQL = """
SELECT count(*) AS rows, count(*) FILTER (WHERE loss IS NULL) AS null_loss,
       count(*) FILTER (WHERE loss = 0) AS zero_loss, count(*) FILTER (WHERE loss < 0) AS negative_loss,
       min(loss) AS min_loss, max(loss) AS max_loss, avg(loss) AS mean_loss,
       stddev_pop(loss) AS stddev_pop_loss,
       quantile_disc(loss, 0.5) AS median_loss
FROM claims_labeled
"""


def _dup_summary(table: str) -> str:
    return f"""
SELECT '{table}' AS table_name, sum(copies)::BIGINT AS rows, sum(versions)::BIGINT AS distinct_rows,
       (sum(copies) - sum(versions))::BIGINT AS extra_copies, count(*) AS distinct_ids,
       count(*) FILTER (WHERE versions >= 2) AS ids_with_versions
FROM (SELECT id, sum(n) AS copies, count(*) AS versions
      FROM (SELECT *, count(*) AS n FROM {table} GROUP BY ALL) GROUP BY id)"""


DUPLICATE_ROWS_REPORT_SQL = _dup_summary("claims_labeled") + "\nUNION ALL" + _dup_summary("claims_scoring")

DUPLICATE_ID_REPORT_SQL = """
SELECT id, sum(n)::BIGINT AS copies, count(*) AS versions, min(loss) AS min_loss, max(loss) AS max_loss
FROM (SELECT *, count(*) AS n FROM claims_labeled GROUP BY ALL)
GROUP BY id HAVING sum(n) >= 2
"""

DEDUPE_CLAIMS_SQL = """
SELECT i.id, i.input_rows, k.kept_rows, i.input_rows - k.kept_rows AS dropped_rows
FROM (SELECT id, count(*) AS input_rows FROM claims_labeled GROUP BY id) i
JOIN (SELECT id, count(*) AS kept_rows FROM (SELECT DISTINCT * FROM claims_labeled) GROUP BY id) k USING (id)
"""

OVERLAP_IDS_SQL = """
SELECT id, l.labeled_rows, s.scoring_rows
FROM (SELECT id, count(*) AS labeled_rows FROM claims_labeled GROUP BY id) l
JOIN (SELECT id, count(*) AS scoring_rows FROM claims_scoring GROUP BY id) s USING (id)
"""

CATEGORY_FREQUENCIES_SQL = f"""
SELECT column_name, value, count(*) FILTER (WHERE side = 0) AS labeled_rows,
       count(*) FILTER (WHERE side = 1) AS scoring_rows
FROM (SELECT *, 0 AS side FROM {_cat_long('claims_labeled', True)}
      UNION ALL SELECT *, 1 AS side FROM {_cat_long('claims_scoring', True)})
GROUP BY column_name, value
"""

TEXT_VARIANT_REPORT_SQL = f"""
WITH c AS (SELECT column_name, value, count(*) AS rows
           FROM (SELECT * FROM {_cat_long('claims_labeled')} UNION ALL SELECT * FROM {_cat_long('claims_scoring')})
           GROUP BY ALL),
k AS (SELECT *, upper(regexp_replace(value, '^\\s+|\\s+$', '', 'g')) AS canonical FROM c)
SELECT column_name, value, canonical, rows FROM k
WHERE (column_name, canonical) IN (SELECT column_name, canonical FROM k GROUP BY ALL HAVING count(*) >= 2)
"""


def _string_profile(table: str, with_table: bool) -> str:
    head = f"'{table}' AS table_name, column_name AS col_name, " if with_table else ""
    tail = "" if with_table else ", column_name AS col_name"
    return f"""
SELECT {head}max(length(value))::INTEGER AS max_length, count(DISTINCT value) AS "unique",
       count(*) FILTER (WHERE value = '') AS is_empty, count(*) FILTER (WHERE value IS NULL) AS is_null{tail}
FROM {_cat_long(table, True)} GROUP BY column_name"""


STRING_PROFILE_SQL = _string_profile("claims_labeled", False)
CLAIMS_PROFILE_REPORT_SQL = (_string_profile("claims_labeled", True) + "\nUNION ALL"
                             + _string_profile("claims_scoring", True))

CATEGORY_UNION_SQL = f"""
SELECT 'labeled' AS source, column_name, value FROM {_cat_long('claims_labeled', True)}
UNION ALL SELECT 'scoring' AS source, column_name, value FROM {_cat_long('claims_scoring', True)}
"""


def _dictionary(tables: list[str]) -> str:
    union = " UNION ALL ".join(f"SELECT * FROM {_cat_long(t)}" for t in tables)
    return f"""
SELECT column_name, value, count(*) AS frequency,
       (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value) - 1)::INTEGER AS idx
FROM ({union}) GROUP BY column_name, value"""


CATEGORY_DICTIONARY_SQL = _dictionary(["claims_labeled", "claims_scoring"])
CATEGORY_DICTIONARY_LABELED_ONLY_SQL = _dictionary(["claims_labeled"])

CATEGORY_ENCODE_SQL = f"""
WITH d AS ({CATEGORY_DICTIONARY_SQL}),
n AS (SELECT column_name, count(*) AS entries FROM d GROUP BY ALL)
SELECT l.id, l.column_name, coalesce(d.idx, n.entries)::DOUBLE AS idx
FROM {_cat_long('claims_labeled', True, 'id')} l
LEFT JOIN d ON d.column_name = l.column_name AND d.value = l.value
JOIN n ON n.column_name = l.column_name
"""

ENCODE_SCORING_KEEP_SQL = f"""
WITH d AS ({CATEGORY_DICTIONARY_LABELED_ONLY_SQL}),
n AS (SELECT column_name, count(*) AS entries FROM d GROUP BY ALL)
SELECT s.id, s.column_name, coalesce(d.idx, n.entries)::DOUBLE AS idx, d.idx IS NULL AS unseen
FROM {_cat_long('claims_scoring', True, 'id')} s
LEFT JOIN d ON d.column_name = s.column_name AND d.value = s.value
JOIN n ON n.column_name = s.column_name
"""

RENAME_LABEL_SQL = "SELECT id, loss::DOUBLE AS label FROM claims_labeled"

DROP_NULL_ROWS_SQL = f"""
SELECT count(*) AS rows_in, count(*) FILTER (WHERE NOT ok) AS rows_removed,
       count(*) FILTER (WHERE ok) AS rows_out
FROM (SELECT loss IS NOT NULL AND NOT {_isnan('loss')} AND {_FEATURES_OK} AND {_CONT_NOT_NAN} AS ok
      FROM claims_labeled)
"""

SELECT_FEATURES_SQL = """
SELECT (row_number() OVER (ORDER BY position))::INTEGER AS position, column_name,
       CASE WHEN role = 'categorical' THEN 'idx_' || column_name ELSE column_name END AS feature_name
FROM column_roles WHERE role IN ('categorical', 'continuous')
"""

CSV_SINK_SQL = "SELECT id, cont1 FROM claims_scoring"

CSV_SCAN_SQL = f"""
WITH cols AS (SELECT column_name, ordinal_position::INTEGER AS position,
                CASE WHEN data_type = 'BIGINT' THEN 'bigint' WHEN data_type = 'DOUBLE' THEN 'double'
                     ELSE 'string' END AS data_type
         FROM information_schema.columns WHERE table_name = 'claims_labeled'),
v AS {_long("claims_labeled", ".*", True, cast="::VARCHAR")}
SELECT cols.column_name, cols.position, cols.data_type, (SELECT count(*) FROM claims_labeled) AS rows,
       count(*) FILTER (WHERE value IS NULL OR value = '') AS nulls,
       count(DISTINCT CASE WHEN value <> '' THEN value END) AS distinct_values
FROM cols JOIN v USING (column_name)
GROUP BY ALL
"""

CLAIMS_INGEST_SQL = """
SELECT 'claims_labeled' AS table_name, count(*) AS rows, 132 AS columns,
       count(*) FILTER (WHERE id IS NULL) AS null_ids FROM claims_labeled
UNION ALL
SELECT 'claims_scoring', count(*), 131, count(*) FILTER (WHERE id IS NULL) FROM claims_scoring
"""

SCORING_QUARANTINE_SQL = f"""
WITH d AS (SELECT DISTINCT column_name, value FROM {_cat_long('claims_labeled')}),
s AS (SELECT row_number() OVER () AS rid, * FROM claims_scoring),
unseen AS (SELECT DISTINCT rid FROM (UNPIVOT (SELECT rid, {", ".join(_CAT_FEATURES)} FROM s)
                                     ON COLUMNS('^cat[0-9]+$') INTO NAME column_name VALUE value) u
           WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.column_name = u.column_name AND d.value = u.value))
SELECT id, CASE WHEN NOT ({_FEATURES_OK}) THEN 'null_feature'
                WHEN NOT ({_CONT_NOT_NAN}) THEN 'nan_feature'
                ELSE 'unseen_category' END AS reason
FROM s WHERE NOT ({_FEATURES_OK}) OR NOT ({_CONT_NOT_NAN}) OR rid IN (SELECT rid FROM unseen)
"""

SCHEMA_COMPARE_SQL = """
WITH t AS (SELECT table_name, column_name, ordinal_position AS pos,
                  CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'VARCHAR' THEN 'string'
                                 WHEN 'DOUBLE' THEN 'double' WHEN 'INTEGER' THEN 'int'
                                 ELSE lower(data_type) END AS type_name
           FROM information_schema.columns WHERE table_name IN ('claims_labeled', 'claims_scoring')),
l AS (SELECT * FROM t WHERE table_name = 'claims_labeled'),
s AS (SELECT * FROM t WHERE table_name = 'claims_scoring')
SELECT coalesce(l.column_name, s.column_name) AS column_name, l.type_name AS labeled_type,
       s.type_name AS scoring_type,
       coalesce(l.type_name = s.type_name, false) AS same_type,
       coalesce(l.column_name, s.column_name) = 'loss' AND l.column_name IS NOT NULL
           AND s.column_name IS NULL AS expected_missing
FROM l FULL JOIN s ON l.column_name = s.column_name
"""

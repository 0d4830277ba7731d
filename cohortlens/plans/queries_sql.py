"""Reference SQL (DuckDB dialect) for the named queries, used to test them.

Each constant is a complete query over the raw tables registered as views
named ``study_registry``, ``soft_records`` and ``workbook_cells``. The SQL is
written from the query definitions independently of the DataFrame code, row
by row and join by join, so that the two can be compared. It is a test
oracle, not an execution path.
"""

from __future__ import annotations

from cohortlens.functions.text import WHITESPACE

_WS = " || ".join(f"chr({ord(c)})" for c in WHITESPACE)


def _strip(x: str) -> str:
    return f"trim({x}, {_WS})"


def _nullif_blank(x: str) -> str:
    return f"nullif({_strip(x)}, '')"


_NUMBER = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
_INF = r"[+-]?inf(inity)?"

BASE_CTES = f"""
rules AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY accession ORDER BY rule_no) AS rn FROM study_registry
  ) WHERE rn = 1
),
recs AS (
  SELECT DISTINCT source_file, record_no, fetched_at, accession, body FROM soft_records
),
ln0 AS (
  SELECT source_file, record_no, fetched_at, accession,
         unnest(list_transform(string_split(body, chr(10)), lambda x, i: struct_pack(x := x, i := i))) AS u
  FROM recs
),
ln AS (
  SELECT source_file, record_no, fetched_at, accession, u.i AS pos,
         CASE WHEN suffix(u.x, chr(13)) THEN left(u.x, length(u.x) - 1) ELSE u.x END AS line
  FROM ln0
),
kv AS (
  SELECT source_file, record_no, fetched_at, accession, pos,
         substr(line, 9, strpos(line, ' = ') - 9) AS k,
         substr(line, strpos(line, ' = ') + 3) AS v
  FROM ln WHERE starts_with(line, '!Sample_') AND strpos(line, ' = ') > 0
),
chars AS (
  SELECT source_file, record_no, fetched_at, accession,
         'characteristics_ch1.'
           || CAST(row_number() OVER (PARTITION BY source_file, record_no, fetched_at ORDER BY pos) - 1 AS VARCHAR)
           || '.' || CASE WHEN strpos(v, ': ') > 0 THEN left(v, strpos(v, ': ') - 1) ELSE v END AS field,
         CASE WHEN strpos(v, ': ') > 0 THEN substr(v, strpos(v, ': ') + 2) ELSE '' END AS value
  FROM kv WHERE k = 'characteristics_ch1'
),
plain AS (
  SELECT source_file, record_no, fetched_at, accession, k AS field, string_agg(v, ',' ORDER BY pos) AS value
  FROM kv WHERE k <> 'characteristics_ch1'
  GROUP BY source_file, record_no, fetched_at, accession, k
),
fields AS (
  SELECT * FROM chars UNION ALL SELECT * FROM plain
),
vers AS (
  SELECT f.source_file, f.record_no, f.fetched_at, f.accession, {_nullif_blank('f.value')} AS sample_id
  FROM fields f JOIN rules r ON f.accession = r.accession AND f.field = r.sample_id_field
),
rfield AS (
  SELECT accession, unnest(list_transform(coalesce(response_fields, []), lambda x, i: struct_pack(name := x, i := i))) AS u
  FROM rules
),
tfield AS (
  SELECT accession, unnest(list_transform(coalesce(timepoint_fields, []), lambda x, i: struct_pack(name := x, i := i))) AS u
  FROM rules
),
resp AS (
  SELECT f.source_file, f.record_no, f.fetched_at, arg_min({_strip('f.value')}, rf.u.i) AS response_raw
  FROM fields f JOIN rfield rf ON f.accession = rf.accession AND f.field = rf.u.name
  WHERE {_strip('f.value')} <> ''
  GROUP BY f.source_file, f.record_no, f.fetched_at
),
tp AS (
  SELECT f.source_file, f.record_no, f.fetched_at, arg_min({_strip('f.value')}, tf.u.i) AS timepoint_raw
  FROM fields f JOIN tfield tf ON f.accession = tf.accession AND f.field = tf.u.name
  WHERE {_strip('f.value')} <> ''
  GROUP BY f.source_file, f.record_no, f.fetched_at
),
title AS (
  SELECT f.source_file, f.record_no, f.fetched_at, {_nullif_blank('f.value')} AS patient_label
  FROM fields f JOIN rules r ON f.accession = r.accession AND f.field = r.title_field
),
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT v.*, row_number() OVER (
      PARTITION BY v.accession, v.sample_id ORDER BY v.fetched_at DESC, v.source_file DESC, v.record_no DESC
    ) AS rn
    FROM vers v WHERE v.sample_id IS NOT NULL
  ) WHERE rn = 1
),
mapping AS (
  SELECT accession, unnest(list_transform(coalesce(response_mapping, []), lambda e, i: struct_pack(raw := e.raw, label := e.label, i := i))) AS u
  FROM rules
),
labelled AS (
  SELECT c.accession, c.sample_id, c.source_file, c.record_no, c.fetched_at,
         rs.response_raw, t.timepoint_raw, ti.patient_label
  FROM cur c
  LEFT JOIN resp rs USING (source_file, record_no, fetched_at)
  LEFT JOIN tp t USING (source_file, record_no, fetched_at)
  LEFT JOIN title ti USING (source_file, record_no, fetched_at)
),
lab AS (
  SELECT l.source_file, l.record_no, l.fetched_at, arg_min(m.u.label, m.u.i) AS response_label
  FROM labelled l JOIN mapping m ON l.accession = m.accession AND m.u.raw = l.response_raw
  GROUP BY l.source_file, l.record_no, l.fetched_at
),
current_meta AS (
  SELECT l.accession AS dataset_accession, l.sample_id, l.response_raw, lb.response_label, l.timepoint_raw,
         CASE WHEN list_contains(coalesce(r.baseline_values, []), l.timepoint_raw) THEN 'baseline' ELSE l.timepoint_raw END
           AS timepoint,
         l.patient_label, l.source_file, l.record_no, l.fetched_at
  FROM labelled l JOIN rules r ON l.accession = r.accession
  LEFT JOIN lab lb USING (source_file, record_no, fetched_at)
),
prepared AS (
  SELECT dataset_accession, sample_id, response_raw, response_label, timepoint_raw, timepoint, patient_label,
         CASE WHEN timepoint = 'baseline' THEN patient_label || '.baseline'
              WHEN timepoint = 'on-treatment' THEN patient_label || '.OnTx' END AS expression_sample_key,
         source_file, record_no, fetched_at
  FROM current_meta
),
cells_d AS (
  SELECT DISTINCT c.source_file, c.sheet, c.row_idx, c.col_idx, c.num_value, c.text_value, c.accession
  FROM workbook_cells c JOIN rules r ON c.accession = r.accession AND c.sheet = r.sheet_name
),
hdr AS (
  SELECT c.accession, c.source_file, min(c.col_idx) FILTER (WHERE c.text_value = r.gene_column) AS gene_col
  FROM cells_d c JOIN rules r ON c.accession = r.accession
  WHERE c.row_idx = 0
  GROUP BY c.accession, c.source_file
  HAVING min(c.col_idx) FILTER (WHERE c.text_value = r.gene_column) IS NOT NULL
),
scol AS (
  SELECT DISTINCT c.accession, c.source_file, c.col_idx, {_strip('c.text_value')} AS key
  FROM cells_d c JOIN hdr h ON c.accession = h.accession AND c.source_file = h.source_file
  WHERE c.row_idx = 0 AND c.col_idx <> h.gene_col AND {_strip('c.text_value')} <> ''
),
drow AS (
  SELECT DISTINCT c.accession, c.source_file, c.row_idx FROM cells_d c
  JOIN hdr h ON c.accession = h.accession AND c.source_file = h.source_file
  WHERE c.row_idx >= 1
),
gene AS (
  SELECT c.source_file, c.row_idx, {_nullif_blank('c.text_value')} AS gene_id
  FROM cells_d c JOIN hdr h ON c.accession = h.accession AND c.source_file = h.source_file
  WHERE c.col_idx = h.gene_col AND c.row_idx >= 1
),
long AS (
  SELECT d.accession AS dataset_accession, d.source_file, d.row_idx, s.col_idx, g.gene_id,
         s.key AS expression_sample_key,
         coalesce(
           c.num_value,
           CASE WHEN regexp_full_match({_strip('c.text_value')}, '{_NUMBER}') THEN CAST({_strip('c.text_value')} AS DOUBLE)
                WHEN regexp_full_match(lower({_strip('c.text_value')}), '{_INF}')
                  THEN CASE WHEN starts_with({_strip('c.text_value')}, '-') THEN -'inf'::DOUBLE ELSE 'inf'::DOUBLE END
           END
         ) AS expression,
         c.text_value AS raw_text, c.num_value, (c.col_idx IS NOT NULL) AS cell_present
  FROM drow d
  JOIN scol s ON d.accession = s.accession AND d.source_file = s.source_file
  LEFT JOIN gene g ON g.source_file = d.source_file AND g.row_idx = d.row_idx
  LEFT JOIN cells_d c ON c.source_file = d.source_file AND c.row_idx = d.row_idx AND c.col_idx = s.col_idx
),
mkeys AS (
  SELECT DISTINCT dataset_accession, expression_sample_key FROM long
),
unmatched AS (
  SELECT p.dataset_accession, p.sample_id, p.expression_sample_key FROM prepared p
  WHERE p.expression_sample_key IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM mkeys k WHERE k.dataset_accession = p.dataset_accession
      AND k.expression_sample_key = p.expression_sample_key)
),
validation AS (
  SELECT p.dataset_accession,
         count(*) FILTER (WHERE p.expression_sample_key IS NULL) AS none_key_count,
         count(*) FILTER (WHERE p.expression_sample_key IS NOT NULL) AS valid_key_count,
         (SELECT count(*) FROM unmatched u WHERE u.dataset_accession = p.dataset_accession) AS unmatched_count
  FROM prepared p GROUP BY p.dataset_accession
),
annotated AS (
  SELECT l.source_file, l.row_idx, l.col_idx, l.gene_id, l.expression_sample_key, l.expression,
         p.sample_id, p.patient_label, p.response_label, p.timepoint, l.dataset_accession
  FROM long l LEFT JOIN prepared p
    ON p.dataset_accession = l.dataset_accession AND p.expression_sample_key = l.expression_sample_key
),
cohort AS (
  SELECT a.gene_id, a.expression_sample_key, a.expression, a.sample_id, a.patient_label, a.response_label,
         a.timepoint, a.dataset_accession
  FROM annotated a JOIN validation v ON v.dataset_accession = a.dataset_accession AND v.unmatched_count = 0
  WHERE a.timepoint = 'baseline' AND a.response_label IN ('responder', 'non_responder') AND a.expression IS NOT NULL
),
staged AS (
  SELECT gene_id, sample_id, expression, response_label, timepoint, dataset_accession FROM cohort
  WHERE gene_id IS NOT NULL AND sample_id IS NOT NULL AND expression IS NOT NULL
),
logged AS (
  SELECT gene_id, sample_id, expression,
         CASE WHEN expression > -1 THEN ln(expression + 1) / ln(2) END AS log2_expression,
         response_label, timepoint, dataset_accession
  FROM staged WHERE timepoint = 'baseline' AND response_label IN ('responder', 'non_responder')
),
means AS (
  SELECT gene_id,
         avg(log2_expression) FILTER (WHERE response_label = 'responder') AS responder_mean,
         avg(log2_expression) FILTER (WHERE response_label = 'non_responder') AS non_responder_mean
  FROM logged GROUP BY gene_id
),
mart AS (
  SELECT gene_id, responder_mean, non_responder_mean, abs(responder_mean - non_responder_mean) AS abs_mean_diff,
         row_number() OVER (ORDER BY round(abs(responder_mean - non_responder_mean), 9) DESC, gene_id) AS rank
  FROM means WHERE responder_mean IS NOT NULL AND non_responder_mean IS NOT NULL
)
"""


def _with(select: str) -> str:
    return "WITH " + BASE_CTES.strip() + "\n" + select


PARSE_METADATA_SQL = _with("""
SELECT dataset_accession, sample_id, response_raw, response_label, timepoint_raw, timepoint FROM prepared
""")

PREPARE_METADATA_SQL = _with("""
SELECT dataset_accession, sample_id, response_raw, response_label, timepoint_raw, timepoint, patient_label,
       expression_sample_key FROM prepared
""")

CURRENT_SAMPLE_METADATA_SQL = _with("SELECT * FROM prepared")

SAMPLE_METADATA_SCAN_SQL = (
    "WITH " + BASE_CTES.strip()
    + "\nSELECT source_file, record_no, fetched_at, accession, field, value FROM fields"
)

UNPIVOT_MATRIX_SQL = _with("""
SELECT dataset_accession, source_file, row_idx, col_idx, gene_id, expression_sample_key, expression FROM long
""")

ANNOTATE_EXPRESSION_SQL = _with("SELECT * FROM annotated")

UNMATCHED_KEYS_SQL = _with("SELECT * FROM unmatched")

VALIDATE_JOIN_KEYS_SQL = _with("""
SELECT dataset_accession, none_key_count, valid_key_count, unmatched_count, unmatched_count = 0 AS passed
FROM validation
""")

BASELINE_COHORT_SQL = _with("SELECT * FROM cohort")

STAGE_EXPRESSION_SQL = _with("SELECT * FROM staged")

LOG_EXPRESSION_SQL = _with("SELECT * FROM logged")

DIFFERENTIAL_GENES_SQL = _with("SELECT * FROM mart")

TOP_DIFFERENTIAL_GENES_SQL = _with("SELECT * FROM mart WHERE rank <= 30")

GENE_GROUP_STATS_SQL = _with("""
SELECT gene_id, response_label, count(DISTINCT sample_id) AS sample_count,
       avg(log2_expression) AS mean_log2_expression, stddev_samp(log2_expression) AS std_log2_expression
FROM logged GROUP BY gene_id, response_label
""")

GROUP_CONTRAST_SQL = _with("""
, stats AS (
  SELECT gene_id, response_label, count(DISTINCT sample_id) AS sample_count, avg(log2_expression) AS m
  FROM logged GROUP BY gene_id, response_label
)
SELECT r.gene_id, r.sample_count AS responder_count, n.sample_count AS non_responder_count,
       r.m AS responder_mean, n.m AS non_responder_mean, abs(r.m - n.m) AS abs_mean_diff
FROM stats r JOIN stats n ON r.gene_id = n.gene_id
WHERE r.response_label = 'responder' AND n.response_label = 'non_responder'
""")

QC_SUMMARY_SQL = _with("""
SELECT * FROM (VALUES
  (1, 'parsed_metadata_rows', (SELECT count(*) FROM prepared)),
  (2, 'parsed_metadata_unique_samples', (SELECT count(DISTINCT sample_id) FROM prepared)),
  (3, 'parsed_metadata_unique_expression_keys', (SELECT count(DISTINCT expression_sample_key) FROM prepared)),
  (4, 'expression_long_rows', (SELECT count(*) FROM long)),
  (5, 'expression_unique_expression_keys', (SELECT count(DISTINCT expression_sample_key) FROM long)),
  (6, 'expression_unique_genes', (SELECT count(DISTINCT gene_id) FROM long)),
  (7, 'merged_rows', (SELECT count(*) FROM annotated)),
  (8, 'merged_unique_samples', (SELECT count(DISTINCT sample_id) FROM annotated)),
  (9, 'merged_null_response_label_rows', (SELECT count(*) FROM annotated WHERE response_label IS NULL)),
  (10, 'merged_null_timepoint_rows', (SELECT count(*) FROM annotated WHERE timepoint IS NULL)),
  (11, 'baseline_rows', (SELECT count(*) FROM cohort)),
  (12, 'baseline_unique_samples', (SELECT count(DISTINCT sample_id) FROM cohort)),
  (13, 'baseline_unique_genes', (SELECT count(DISTINCT gene_id) FROM cohort)),
  (14, 'baseline_null_expression_rows', (SELECT count(*) FROM cohort WHERE expression IS NULL))
) AS t(ord, metric, value)
""")

RUN_SUMMARY_SQL = _with("""
SELECT (SELECT count(*) FROM prepared) AS parsed_metadata_rows,
       (SELECT count(*) FROM long) AS expression_long_rows,
       (SELECT count(*) FROM cohort) AS baseline_rows,
       (SELECT count(DISTINCT sample_id) FROM cohort) AS baseline_samples,
       (SELECT count(DISTINCT gene_id) FROM cohort) AS baseline_genes
""")

SAMPLE_LABELS_SQL = _with("""
SELECT DISTINCT sample_id, response_label, dataset_accession FROM cohort WHERE sample_id IS NOT NULL
""")

RESPONSE_COUNTS_SQL = _with("""
, c AS (SELECT response_label, count(DISTINCT sample_id) AS samples FROM cohort WHERE sample_id IS NOT NULL
        GROUP BY response_label)
SELECT response_label, samples, row_number() OVER (ORDER BY samples DESC, response_label) AS position FROM c
""")

STUDY_RESPONSE_COUNTS_SQL = _with("""
SELECT dataset_accession, response_label, count(DISTINCT sample_id) AS samples FROM cohort
GROUP BY dataset_accession, response_label
""")

SAMPLE_SUMMARY_SQL = _with("""
, s AS (
  SELECT sample_id, response_label, count(DISTINCT gene_id) AS n_genes, avg(expression) AS mean_expression,
         quantile_cont(expression, 0.5) AS median_expression,
         count(*) FILTER (WHERE expression = 0) / count(*) AS zero_fraction
  FROM cohort WHERE sample_id IS NOT NULL AND response_label IS NOT NULL GROUP BY sample_id, response_label
)
SELECT *, row_number() OVER (ORDER BY response_label, sample_id) AS position FROM s
""")

BOXPLOT_STATS_SQL = _with("""
, v AS (SELECT gene_id, response_label, log2_expression AS x FROM logged WHERE log2_expression IS NOT NULL),
q AS (
  SELECT gene_id, response_label, count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
         quantile_cont(x, 0.75) AS q3
  FROM v GROUP BY gene_id, response_label
),
w AS (
  SELECT q.gene_id, q.response_label, q.n, q.q1, q.median, q.q3,
         least(q.q1, min(v.x) FILTER (WHERE v.x >= q.q1 - 1.5 * (q.q3 - q.q1))) AS whisker_low,
         greatest(q.q3, max(v.x) FILTER (WHERE v.x <= q.q3 + 1.5 * (q.q3 - q.q1))) AS whisker_high
  FROM q JOIN v USING (gene_id, response_label)
  GROUP BY q.gene_id, q.response_label, q.n, q.q1, q.median, q.q3
)
SELECT w.*, (SELECT count(*) FROM v WHERE v.gene_id = w.gene_id AND v.response_label = w.response_label
             AND (v.x < w.whisker_low OR v.x > w.whisker_high)) AS n_outliers
FROM w
""")

GENE_VARIANCE_SQL = _with("""
, s AS (SELECT DISTINCT sample_id FROM logged),
g AS (SELECT DISTINCT gene_id FROM logged),
cells AS (SELECT sample_id, gene_id, avg(log2_expression) AS m FROM logged GROUP BY sample_id, gene_id),
grid AS (
  SELECT g.gene_id, s.sample_id, coalesce(c.m, 0.0) AS v, c.m IS NOT NULL AS obs
  FROM g CROSS JOIN s LEFT JOIN cells c ON c.gene_id = g.gene_id AND c.sample_id = s.sample_id
)
SELECT gene_id, var_samp(v) AS variance, count(*) FILTER (WHERE obs) AS observed_samples FROM grid GROUP BY gene_id
""")

TOP_VARIABLE_GENES_SQL = GENE_VARIANCE_SQL.replace(
    "SELECT gene_id, var_samp(v) AS variance, count(*) FILTER (WHERE obs) AS observed_samples FROM grid GROUP BY gene_id",
    """, var AS (SELECT gene_id, var_samp(v) AS variance FROM grid GROUP BY gene_id)
SELECT gene_id, variance, rank FROM (
  SELECT gene_id, variance, row_number() OVER (ORDER BY round(variance, 9) DESC, gene_id) AS rank
  FROM var WHERE variance IS NOT NULL) WHERE rank <= 500""",
)

REGISTRY_LOOKUP_SQL = """
WITH acc AS (
  SELECT accession FROM study_registry UNION SELECT accession FROM soft_records
  UNION SELECT accession FROM workbook_cells
)
SELECT a.accession,
       (SELECT min(rule_no) FROM study_registry r WHERE r.accession = a.accession) AS rule_no,
       (SELECT count(*) FROM study_registry r WHERE r.accession = a.accession) AS rules,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM soft_records) s WHERE s.accession = a.accession)
         AS metadata_records,
       (SELECT count(DISTINCT source_file) FROM workbook_cells w WHERE w.accession = a.accession) AS workbooks,
       (SELECT min(rule_no) FROM study_registry r WHERE r.accession = a.accession) IS NOT NULL AS known
FROM acc a
"""

WORKBOOK_SHEET_CHECK_SQL = """
WITH rules AS (
  SELECT * FROM study_registry QUALIFY row_number() OVER (PARTITION BY accession ORDER BY rule_no) = 1
),
files AS (SELECT DISTINCT accession, source_file FROM workbook_cells WHERE accession IN (SELECT accession FROM rules))
SELECT f.accession AS dataset_accession, f.source_file,
       CASE WHEN NOT EXISTS (SELECT 1 FROM workbook_cells c WHERE c.source_file = f.source_file AND c.sheet = r.sheet_name)
              THEN 'sheet_missing'
            ELSE 'gene_column_missing' END AS reason
FROM files f JOIN rules r ON f.accession = r.accession
WHERE NOT EXISTS (
  SELECT 1 FROM workbook_cells c WHERE c.source_file = f.source_file AND c.sheet = r.sheet_name
    AND c.row_idx = 0 AND c.text_value = r.gene_column)
"""

QUERY_SQL = {
    "registry_lookup": REGISTRY_LOOKUP_SQL,
    "sample_metadata_scan": SAMPLE_METADATA_SCAN_SQL,
    "parse_metadata": PARSE_METADATA_SQL,
    "prepare_metadata": PREPARE_METADATA_SQL,
    "current_sample_metadata": CURRENT_SAMPLE_METADATA_SQL,
    "workbook_sheet_check": WORKBOOK_SHEET_CHECK_SQL,
    "unpivot_matrix": UNPIVOT_MATRIX_SQL,
    "annotate_expression": ANNOTATE_EXPRESSION_SQL,
    "unmatched_keys": UNMATCHED_KEYS_SQL,
    "validate_join_keys": VALIDATE_JOIN_KEYS_SQL,
    "baseline_cohort": BASELINE_COHORT_SQL,
    "stage_expression": STAGE_EXPRESSION_SQL,
    "log_expression": LOG_EXPRESSION_SQL,
    "gene_group_stats": GENE_GROUP_STATS_SQL,
    "group_contrast": GROUP_CONTRAST_SQL,
    "differential_genes": DIFFERENTIAL_GENES_SQL,
    "top_differential_genes": TOP_DIFFERENTIAL_GENES_SQL,
    "qc_summary": QC_SUMMARY_SQL,
    "run_summary": RUN_SUMMARY_SQL,
    "sample_labels": SAMPLE_LABELS_SQL,
    "response_counts": RESPONSE_COUNTS_SQL,
    "study_response_counts": STUDY_RESPONSE_COUNTS_SQL,
    "sample_summary": SAMPLE_SUMMARY_SQL,
    "boxplot_stats": BOXPLOT_STATS_SQL,
    "gene_variance": GENE_VARIANCE_SQL,
    "top_variable_genes": TOP_VARIABLE_GENES_SQL,
}

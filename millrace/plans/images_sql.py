"""DuckDB reference queries for the ``images`` plans."""

from millrace.plans.annotation_sql import strip_whitespace

SAMPLES_CTE = rf"""
images AS (
    SELECT file_path[8:-5] AS stem, payload AS image, modified_at AS image_at
    FROM stored_files WHERE regexp_full_match(file_path, 'images/[^/]*\.png')),
texts AS (
    SELECT file_path[8:-5] AS stem, {strip_whitespace("decode(payload)")} AS text, modified_at AS label_at
    FROM stored_files WHERE regexp_full_match(file_path, 'labels/[^/]*\.txt')),
pairs AS (
    SELECT *, if(regexp_full_match(text, '\d{{1,9}}'), try_cast(text AS INT), NULL) AS class_id
    FROM images LEFT JOIN texts USING (stem)),
samples AS (SELECT *, row_number() OVER (ORDER BY stem) - 1 AS sample_no FROM pairs WHERE class_id IS NOT NULL)"""

IMAGE_LABEL_PAIRS = f"""
WITH {SAMPLES_CTE}
SELECT stem, octet_length(image) AS size_bytes,
    CASE WHEN text IS NULL THEN 'missing_label' WHEN class_id IS NULL THEN 'bad_label' ELSE 'ok' END AS pair_status,
    class_id
FROM pairs"""

IMAGE_EXPORT = f"""
WITH {SAMPLES_CTE}
SELECT 'images/' || sample_no || '.png' AS file_path, octet_length(image) AS size_bytes, md5(image) AS content_md5
FROM samples
UNION ALL SELECT 'labels/' || sample_no || '.txt', length(class_id::VARCHAR), md5(class_id::VARCHAR) FROM samples"""

NUMBERED_SAMPLES = f"""
WITH {SAMPLES_CTE}
SELECT stem, sample_no, class_id, octet_length(image) AS size_bytes, md5(image) AS image_md5 FROM samples"""

SHARD_LOOKUP = f"""
WITH {SAMPLES_CTE}, wanted AS (SELECT DISTINCT unnest([42, n - 1, n]) AS sample_no FROM (SELECT count(*) AS n FROM samples))
SELECT sample_no, stem IS NOT NULL AS is_found, stem, class_id, md5(image) AS image_md5
FROM wanted LEFT JOIN samples USING (sample_no)"""

SHARD_BULK_FETCH = f"""
WITH {SAMPLES_CTE}, requests AS (SELECT DISTINCT prediction_id, example_no AS sample_no FROM prediction_log)
SELECT prediction_id, sample_no, stem IS NOT NULL AS is_found, stem, class_id, md5(image) AS image_md5
FROM requests LEFT JOIN samples USING (sample_no)"""

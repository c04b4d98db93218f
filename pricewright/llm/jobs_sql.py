"""What some of the jobs return, stated in DuckDB SQL. The tests compare the two."""

LINE_DEDUP = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
), keyed AS (
    SELECT *, translate(
        regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS key
    FROM lines
), judged AS (
    SELECT *, length(key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY key) AS dropped
    FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT dropped), ''))
        AS kept_sha256
FROM judged GROUP BY doc_id
"""

_NEAREST_CENTROIDS = """
    SELECT vec_id, part, entry, sum((c.value - b.value) * (c.value - b.value)) AS distance
    FROM components c JOIN {book} b USING (part, position)
    GROUP BY vec_id, part, entry
    QUALIFY row_number() OVER (PARTITION BY vec_id, part ORDER BY distance, entry) = 1
"""

_UPDATED_CENTROIDS = f"""
    SELECT part, entry, position, coalesce(mean, value) AS value
    FROM {{book}} LEFT JOIN (
        SELECT part, entry, position, floor(sum(value) / count(*))::BIGINT AS mean
        FROM components JOIN ({_NEAREST_CENTROIDS}) USING (vec_id, part) GROUP BY ALL
    ) USING (part, entry, position)
"""

VECTOR_COMPRESSION = f"""
WITH usable AS (
    SELECT *, len(embedding) // 16 AS width, row_number() OVER (ORDER BY vec_id) - 1 AS place
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), components AS (
    SELECT vec_id, place, i // width AS part, i % width AS position,
        floor(256 * x::DOUBLE)::BIGINT AS value
    FROM (SELECT *, unnest(embedding) AS x, generate_subscripts(embedding, 1) - 1 AS i FROM usable)
), seeds AS (SELECT part, place AS entry, position, value FROM components WHERE place < 64),
moved_once AS ({_UPDATED_CENTROIDS.format(book="seeds")}),
moved_twice AS ({_UPDATED_CENTROIDS.format(book="moved_once")}),
codes AS (
    SELECT vec_id, string_agg(printf('%02x', entry), '' ORDER BY part) AS code,
        sum(distance)::BIGINT AS error
    FROM ({_NEAREST_CENTROIDS.format(book="moved_twice")}) GROUP BY vec_id
)
SELECT vec_id, code, error, (sum(error) OVER (PARTITION BY label))::BIGINT AS label_error,
    (SELECT sha256(string_agg(value::VARCHAR, ',' ORDER BY part, entry, position)) FROM moved_twice)
        AS codebooks_sha256
FROM codes JOIN usable USING (vec_id)
"""

"""What the jobs with a fixed result compute, as plain DuckDB SQL that shares no code with them."""

NEAR_DUPLICATE_COMPONENTS = r"""
WITH RECURSIVE worded AS (
  SELECT doc_id, regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
  ) AS words
  FROM documents
),
placed AS (
  SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded
),
shingles AS MATERIALIZED (
  SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER along, lead(word, 2) OVER along) AS shingle
  FROM placed
  WINDOW along AS (PARTITION BY doc_id ORDER BY place)
  QUALIFY place <= greatest(n_words - 2, 1)
),
sizes AS (SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
  SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
),
links AS MATERIALIZED (
  SELECT one, other, shared.n = greatest(a.n, b.n) AS is_equal
  FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
  WHERE 100 * shared.n >= 90 * (a.n + b.n - shared.n)
),
reached AS (
  SELECT doc_id, doc_id AS one FROM documents
  UNION
  SELECT doc_id, other FROM reached JOIN links USING (one)
)
SELECT
  doc_id,
  n AS n_shingles,
  (SELECT min(one) FROM reached WHERE reached.doc_id = sizes.doc_id) AS component_id,
  coalesce((SELECT min(other) FROM links WHERE one = doc_id AND is_equal), doc_id) AS class_id
FROM sizes
"""

SHARED_LINE_REMOVAL = r"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
placed AS (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split),
keyed AS (
  SELECT *, translate(
    regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
    'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
    'abcdefghijklmnopqrstuvwxyz'
  ) AS key
  FROM placed
),
judged AS (
  SELECT *, length(key) >= 40 AND count(DISTINCT doc_id) OVER same >= 5 AND doc_id < max(doc_id) OVER same AS goes
  FROM keyed
  WINDOW same AS (PARTITION BY key)
)
SELECT
  doc_id,
  count(*) AS n_lines,
  count(*) FILTER (goes) AS n_dropped,
  sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM judged
GROUP BY doc_id
"""

REPEATED_PASSAGE_REMOVAL = r"""
WITH coded AS (SELECT doc_id, hex(encode(coalesce(text, ''))) AS digits, strlen(digits) // 2 AS n_bytes FROM documents),
blocks AS (SELECT doc_id, digits, unnest(range(0, n_bytes, 400)) AS first FROM coded),
stretches AS (SELECT doc_id, first, substr(digits, 2 * first + 1, 1600) AS digits FROM blocks),
steps AS (SELECT *, unnest(range(least(400, strlen(digits) // 2))) AS step FROM stretches),
places AS (
  SELECT doc_id, first + step AS place, substr(digits, 2 * step + 1, 2) AS byte,
    CASE WHEN 2 * step + 800 <= strlen(digits) THEN md5_number(substr(digits, 2 * step + 1, 800)) END AS string
  FROM steps
),
judged AS (SELECT *, count(string) OVER (PARTITION BY string) > 1 AS repeats FROM places),
covered AS (
  SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 399 PRECEDING) AS goes FROM judged
),
opened AS (SELECT *, goes > lag(goes, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens FROM covered)
SELECT
  doc_id,
  n_bytes,
  count(*) FILTER (goes) AS n_removed,
  count(*) FILTER (opens) AS n_spans,
  sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT goes), ''))) AS kept_sha256
FROM coded LEFT JOIN opened USING (doc_id)
GROUP BY doc_id, n_bytes
"""

FILTER_INTERACTIONS = r"""
WITH RECURSIVE letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter),
orders AS (
  SELECT '' AS filter_order
  UNION ALL
  SELECT filter_order || letter FROM orders JOIN letters ON NOT contains(filter_order, letter)
),
steps AS (SELECT *, strpos(filter_order, letter)::INT AS step FROM orders, letters WHERE length(filter_order) = 5),
worded AS (
  SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS whole,
    regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words
  FROM documents
),
judged AS (
  SELECT doc_id, part, concat(
    if(len(words) < 100, 'A', ''),
    if(100 * len(list_distinct(words)) < 80 * len(words), 'B', ''),
    if(100 * len(regexp_extract_all(whole, '[A-Z]')) > 10 * length(whole), 'C', ''),
    if(regexp_matches(whole, '[#$%&*|]'), 'D', ''),
    if(doc_id > min(doc_id) OVER (PARTITION BY whole), 'E', '')
  ) AS failed
  FROM worded
),
walked AS (
  SELECT *, contains(failed, letter) AS fails,
    min(if(contains(failed, letter), step, 6)) OVER (PARTITION BY doc_id, filter_order) AS leaves_at
  FROM judged LEFT JOIN labels USING (doc_id), steps
)
SELECT
  part,
  filter_order,
  step,
  count(*) FILTER (leaves_at > step) AS kept,
  count(*) FILTER (leaves_at = step) AS removed,
  count(*) FILTER (fails AND leaves_at < step) AS redundant,
  count(*) FILTER (failed = letter) AS unique_fails,
  count(*) FILTER (leaves_at = step AND quality = 1) AS good_lost,
  count(*) FILTER (leaves_at = step AND toxic = 1) AS toxic_lost,
  (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley
FROM walked
GROUP BY part, filter_order, step, letter
"""

_NEAREST_ENTRIES_CTE = """
nearest_{0} AS MATERIALIZED (
  SELECT vec_id, label, part, numbers, entry,
    list_sum([(pair[1] - pair[2]) * (pair[1] - pair[2]) FOR pair IN list_zip(numbers, centre)]) AS squared
  FROM parts JOIN entries_{0} USING (part)
  QUALIFY row_number() OVER (PARTITION BY vec_id, part ORDER BY squared, entry) = 1
)"""
_UPDATED_ENTRIES_CTE = """
entries_{1} AS MATERIALIZED (
  SELECT part, entry, coalesce(mean, centre) AS centre
  FROM entries_{0} LEFT JOIN (
    SELECT part, entry, list(mean ORDER BY place) AS mean
    FROM (
      SELECT part, entry, place, floor(sum(number) / count(*))::BIGINT AS mean
      FROM (SELECT part, entry, unnest(numbers) AS number, generate_subscripts(numbers, 1) AS place FROM nearest_{0})
      GROUP BY ALL
    )
    GROUP BY ALL
  ) USING (part, entry)
)"""
EMBEDDING_CODES = f"""
WITH whole AS (
  SELECT vec_id, label, [floor(1024 * x::DOUBLE)::BIGINT FOR x IN embedding] AS numbers, len(embedding) // 4 AS width
  FROM (SELECT * FROM embeddings WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding))
),
parts AS MATERIALIZED (
  SELECT vec_id, label, part, numbers[part * width + 1 : (part + 1) * width] AS numbers FROM whole, range(4) AS _(part)
),
entries_0 AS (
  SELECT part, row_number() OVER (PARTITION BY part ORDER BY vec_id) - 1 AS entry, numbers AS centre
  FROM parts
  QUALIFY entry < 256
),{"".join(f"{_NEAREST_ENTRIES_CTE},{_UPDATED_ENTRIES_CTE},".format(no, no + 1) for no in range(4))}{_NEAREST_ENTRIES_CTE.format(4)}
SELECT
  vec_id,
  string_agg(printf('%02x', entry), '' ORDER BY part) AS code,
  sum(squared)::BIGINT AS error,
  (sum(sum(squared)) OVER (PARTITION BY label))::BIGINT AS label_error,
  (SELECT sha256(array_to_string(flatten(list(centre ORDER BY part, entry)), ',')) FROM entries_4) AS codebooks_sha256
FROM nearest_4
GROUP BY vec_id, label
"""

"""Reference SQL (DuckDB dialect) stating what the jobs return.

Each constant is a complete query over the corpus tables registered as views
under their own names.  The test-suite runs them with DuckDB and compares the
rows with the Spark jobs; they are a statement of the semantics, not the way the
jobs are computed.
"""

# Shared definitions: de-duplicated tables, current files, the line-reader
# corpus (``cl``), its word occurrences (``w``) and each language's winner.
CORPUS = r"""
WITH files AS (SELECT DISTINCT * FROM text_files),
ev AS (SELECT DISTINCT * FROM file_events),
lines AS (SELECT DISTINCT * FROM text_lines),
latest AS (
  SELECT * FROM files
  QUALIFY row_number() OVER (PARTITION BY rel_path ORDER BY modified_at DESC, file_id DESC) = 1),
cur AS (
  SELECT l.*, CASE WHEN len(string_split(rel_path, '/')) >= 2 THEN string_split(rel_path, '/')[1] END AS language,
         string_split(rel_path, '/') AS segs
  FROM latest l
  WHERE NOT EXISTS (SELECT 1 FROM ev WHERE ev.rel_path = l.rel_path AND ev.action = 'deleted'
                    AND ev.event_time >= l.modified_at)),
lr AS (
  SELECT * FROM cur
  WHERE len(segs) = 3 AND suffix(segs[3], '.txt') AND NOT starts_with(segs[3], '_') AND NOT starts_with(segs[3], '.')),
cl AS (SELECT lr.language, lr.rel_path AS path, ln.file_id, ln.line_no, ln.text FROM lines ln JOIN lr USING (file_id)),
tk AS (SELECT *, regexp_extract_all(text, '\p{L}+') AS ws FROM cl),
w AS (
  SELECT language, path, file_id, line_no, CAST(generate_subscripts(ws, 1) - 1 AS INTEGER) AS pos, unnest(ws) AS word
  FROM tk),
vocab AS (SELECT DISTINCT language, word FROM w),
best AS (
  SELECT language, word, CAST(length(word) AS INTEGER) AS length FROM vocab
  QUALIFY row_number() OVER (PARTITION BY language ORDER BY length(word) DESC, word) = 1)
"""

RANKED_LONGEST_WORDS = CORPUS + """
SELECT CAST(row_number() OVER (ORDER BY length DESC, language) AS INTEGER) AS rank, language, word, length,
       concat_ws(' - ', coalesce(language, '?'), word, CAST(length AS VARCHAR)) AS line
FROM best
"""

LABELLED_LONGEST_WORDS = CORPUS + """
SELECT language, word, length,
       'Sprache:' || language || ' Längstes Wort:' || word || ' Länge: ' || CAST(length AS VARCHAR) AS line
FROM best
"""

DOCUMENTS_LONGEST_WORDS = r"""
WITH d AS (SELECT DISTINCT lang AS language, doc_id, text FROM documents),
w AS (SELECT DISTINCT language, unnest(regexp_extract_all(text, '\p{L}+')) AS word FROM d),
best AS (
  SELECT language, word, CAST(length(word) AS INTEGER) AS length FROM w
  QUALIFY row_number() OVER (PARTITION BY language ORDER BY length(word) DESC, word) = 1)
SELECT CAST(row_number() OVER (ORDER BY length DESC, language NULLS LAST) AS INTEGER) AS rank, language, word, length
FROM best
"""

OVERALL_LONGEST_WORD = CORPUS + """
SELECT language, word, length FROM best ORDER BY length DESC, language, word LIMIT 1
"""

KEEP_EMPTY_LANGUAGES = CORPUS + """
SELECT f.folder_name AS language, coalesce(b.word, '') AS word, CAST(coalesce(b.length, 0) AS INTEGER) AS length
FROM lang_folders f LEFT JOIN best b ON b.language = f.folder_name
"""

FIRST_LONGEST_WORD = CORPUS + """
SELECT language, word, CAST(length(word) AS INTEGER) AS length, path, line_no, pos FROM w
QUALIFY row_number() OVER (PARTITION BY language ORDER BY length(word) DESC, path, line_no, pos) = 1
"""

SEQUENTIAL_LONGEST_WORDS = CORPUS + r"""
, tf AS (SELECT * FROM cur WHERE len(segs) = 3 AND segs[2] = 'TXT'),
tl AS (SELECT tf.language, tf.rel_path AS path, ln.line_no, regexp_extract_all(ln.text, '\p{L}+') AS ws
       FROM lines ln JOIN tf USING (file_id)),
tw AS (SELECT language, path, line_no, generate_subscripts(ws, 1) AS pos, unnest(ws) AS word FROM tl),
tb AS (SELECT language, word, CAST(length(word) AS INTEGER) AS length FROM tw
       WHERE NOT contains(word, '……') AND NOT contains(word, '[LocalizedFileNames]')
       QUALIFY row_number() OVER (PARTITION BY language ORDER BY length(word) DESC, path, line_no, pos) = 1),
langs AS (SELECT DISTINCT folder_name AS language FROM lang_folders WHERE list_contains(subfolders, 'TXT')),
filled AS (SELECT l.language, coalesce(tb.word, '') AS word, CAST(coalesce(tb.length, 0) AS INTEGER) AS length
           FROM langs l LEFT JOIN tb USING (language)),
kept AS (SELECT * FROM filled QUALIFY row_number() OVER (PARTITION BY length ORDER BY language DESC) = 1)
SELECT language, word, length, concat_ws(' - ', coalesce(language, '?'), word, CAST(length AS VARCHAR)) AS line FROM kept
"""

LONGEST_WORDS_AS_OF = r"""
WITH files AS (SELECT DISTINCT * FROM text_files),
ev AS (SELECT DISTINCT * FROM file_events),
lines AS (SELECT DISTINCT * FROM text_lines),
last AS (
  SELECT * FROM ev WHERE event_time <= TIMESTAMPTZ '2022-01-01 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY rel_path ORDER BY event_time DESC, event_id DESC) = 1),
v AS (
  SELECT file_id, string_split(rel_path, '/')[1] AS language FROM last
  WHERE action <> 'deleted' AND len(string_split(rel_path, '/')) = 3
    AND suffix(string_split(rel_path, '/')[3], '.txt')
    AND NOT starts_with(string_split(rel_path, '/')[3], '_') AND NOT starts_with(string_split(rel_path, '/')[3], '.')
    AND file_id IN (SELECT file_id FROM files)),
w AS (SELECT DISTINCT language, unnest(regexp_extract_all(text, '\p{L}+')) AS word FROM lines JOIN v USING (file_id)),
best AS (
  SELECT language, word, CAST(length(word) AS INTEGER) AS length FROM w
  QUALIFY row_number() OVER (PARTITION BY language ORDER BY length(word) DESC, word) = 1)
SELECT CAST(row_number() OVER (ORDER BY length DESC, language) AS INTEGER) AS rank, language, word, length FROM best
"""

LONGEST_WORD_PER_FILE = CORPUS + """
SELECT file_id, path, language, word, CAST(length(word) AS INTEGER) AS length FROM w
QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY length(word) DESC, word) = 1
"""

TOP_K_LONGEST_WORDS = CORPUS + """
SELECT language, CAST(row_number() OVER (PARTITION BY language ORDER BY length(word) DESC, word) AS INTEGER) AS rank,
       word, CAST(length(word) AS INTEGER) AS length
FROM vocab
QUALIFY rank <= 10
"""

ALL_TIED_LONGEST_WORDS = CORPUS + """
, occ AS (SELECT language, word, count(*) AS occurrences FROM w GROUP BY ALL),
mx AS (SELECT language, max(length(word)) AS m FROM vocab GROUP BY ALL),
tied AS (SELECT o.* FROM occ o JOIN mx USING (language) WHERE length(o.word) = mx.m)
SELECT language, word, CAST(length(word) AS INTEGER) AS length,
       count(*) OVER (PARTITION BY language) AS n_tied, occurrences
FROM tied
"""

CASEFOLDED_LONGEST_WORDS = CORPUS + """
, lw AS (SELECT DISTINCT language, lower(word) AS word FROM vocab),
b AS (SELECT language, word, CAST(length(word) AS INTEGER) AS length FROM lw
      QUALIFY row_number() OVER (PARTITION BY language ORDER BY length(word) DESC, word) = 1)
SELECT CAST(row_number() OVER (ORDER BY length DESC, language) AS INTEGER) AS rank, language, word, length FROM b
"""

NORMALIZED_LONGEST_WORDS = CORPUS + r"""
, nw AS (SELECT DISTINCT nfc_normalize(language) AS language,
                unnest(regexp_extract_all(nfc_normalize(text), '\p{L}+')) AS word FROM cl WHERE text IS NOT NULL),
b AS (SELECT language, word, CAST(length(word) AS INTEGER) AS length FROM nw
      QUALIFY row_number() OVER (PARTITION BY language ORDER BY length(word) DESC, word) = 1)
SELECT CAST(row_number() OVER (ORDER BY length DESC, language) AS INTEGER) AS rank, language, word, length FROM b
"""

BLOCKLISTED_LONGEST_WORDS = CORPUS + """
, terms AS (SELECT DISTINCT term FROM junk_substrings WHERE term IS NOT NULL),
kept AS (SELECT * FROM vocab v WHERE NOT EXISTS (SELECT 1 FROM terms t WHERE contains(v.word, t.term))),
b AS (SELECT language, word, CAST(length(word) AS INTEGER) AS length FROM kept
      QUALIFY row_number() OVER (PARTITION BY language ORDER BY length(word) DESC, word) = 1)
SELECT CAST(row_number() OVER (ORDER BY length DESC, language) AS INTEGER) AS rank, language, word, length FROM b
"""

WINNER_OCCURRENCES = CORPUS + """
SELECT w.language, w.word, w.file_id, w.path, w.line_no, w.pos FROM w JOIN best b USING (language, word)
"""

VARIANT_AGREEMENT = CORPUS + r"""
, tf AS (SELECT * FROM cur WHERE len(segs) = 3 AND segs[2] = 'TXT'),
fw AS (SELECT tf.language, unnest(regexp_extract_all(ln.text, '\p{L}+')) AS word FROM lines ln JOIN tf USING (file_id)),
fl AS (SELECT language, CAST(max(length(word)) AS INTEGER) AS file_length FROM fw GROUP BY ALL),
ll AS (SELECT language, length AS line_length FROM best)
SELECT language, line_length, file_length, coalesce(line_length = file_length, false) AS agree
FROM ll FULL OUTER JOIN fl USING (language)
"""

REQUESTED_LONGEST_WORDS = CORPUS + """
, runs AS (SELECT * FROM analysis_runs WHERE length_unit IS NULL OR length_unit IN ('codepoint', 'utf16')),
req AS (
  SELECT r.run_id, v.language, v.word,
         r.exclude_substrings, coalesce(r.length_unit, 'codepoint') AS unit
  FROM runs r JOIN vocab v
    ON r.languages IS NULL OR list_contains(r.languages, v.language)),
kept AS (
  SELECT * FROM req
  WHERE NOT coalesce(list_bool_or(list_transform(list_filter(exclude_substrings, lambda s: s IS NOT NULL),
                                                  lambda s: contains(word, s))), false)),
sized AS (
  SELECT run_id, language, word,
         CAST(length(word) + CASE WHEN unit = 'utf16'
              THEN len(list_filter(string_split(word, ''), lambda c: unicode(c) > 65535)) ELSE 0 END AS INTEGER) AS length
  FROM kept),
b AS (SELECT * FROM sized QUALIFY row_number() OVER (PARTITION BY run_id, language ORDER BY length DESC, word) = 1)
SELECT run_id, CAST(row_number() OVER (PARTITION BY run_id ORDER BY length DESC, language) AS INTEGER) AS rank,
       language, word, length
FROM b
"""

CORPUS_SNAPSHOT_MERGE = CORPUS + """
SELECT c.rel_path, c.file_id, c.language, c.file_name, c.modified_at, c.size_bytes,
       (SELECT count(DISTINCT line_no) FROM lines l WHERE l.file_id = c.file_id) AS n_lines
FROM cur c
"""

CORPUS_INGEST_VALIDATION = CORPUS + """
, raw AS (SELECT file_id, line_no, count(*) AS dup_count, bool_or(text IS NULL) AS is_null FROM text_lines GROUP BY ALL)
SELECT r.file_id, r.line_no,
       CASE WHEN r.file_id NOT IN (SELECT file_id FROM files) THEN 'orphan'
            WHEN r.file_id NOT IN (SELECT file_id FROM cur) THEN 'not_current'
            WHEN r.file_id NOT IN (SELECT file_id FROM lr) THEN 'outside_layout'
            WHEN r.is_null THEN 'undecodable' END AS reason,
       r.dup_count
FROM raw r
"""

CORPUS_LANGUAGES = CORPUS + """
SELECT language, count(*) AS n_files FROM lr WHERE file_id IN (SELECT file_id FROM lines) GROUP BY ALL
"""

CORPUS_LINES = CORPUS + """
SELECT language, path, file_id, line_no, text FROM cl
"""

CORPUS_FILES = CORPUS + """
, tf AS (SELECT * FROM cur WHERE len(segs) = 3 AND segs[2] = 'TXT')
SELECT tf.language, tf.rel_path AS path, tf.file_id,
       string_agg(coalesce(ln.text, ''), chr(10) ORDER BY ln.line_no) AS text
FROM lines ln JOIN tf USING (file_id)
GROUP BY ALL
"""

TOKENIZE = CORPUS + """
SELECT file_id, line_no, pos, language, word FROM w
"""

VOCABULARY = CORPUS + """
SELECT language, word FROM vocab
"""

WORD_LENGTHS = CORPUS + """
SELECT language, word, CAST(length(word) AS INTEGER) AS length,
       CAST(length(word) + len(list_filter(string_split(word, ''), lambda c: unicode(c) > 65535)) AS INTEGER) AS length_utf16
FROM vocab
"""

MISPLACED_FILES = CORPUS + """
SELECT file_id, rel_path,
       CASE WHEN len(segs) = 1 THEN 'root_level' WHEN len(segs) = 2 THEN 'too_shallow'
            WHEN len(segs) >= 4 THEN 'too_deep'
            WHEN starts_with(file_name, '_') OR starts_with(file_name, '.') THEN 'hidden'
            WHEN NOT suffix(file_name, '.txt') THEN 'not_txt' END AS reason
FROM cur
WHERE reason IS NOT NULL
"""

WORD_FREQUENCIES = CORPUS + """
SELECT language, word, count(*) AS occurrences, count(DISTINCT file_id) AS n_files FROM w GROUP BY ALL
"""

TOP_FREQUENT_WORDS = CORPUS + """
, f AS (SELECT language, word, count(*) AS occurrences FROM w GROUP BY ALL)
SELECT language, CAST(row_number() OVER (PARTITION BY language ORDER BY occurrences DESC, word) AS INTEGER) AS rank,
       word, occurrences
FROM f QUALIFY rank <= 20
"""

WORD_LENGTH_HISTOGRAM = CORPUS + """
SELECT language, CAST(length(word) AS INTEGER) AS length, count(DISTINCT word) AS distinct_words, count(*) AS occurrences
FROM w GROUP BY ALL
"""

LANGUAGE_SUMMARY = CORPUS + """
, ls AS (SELECT language, count(DISTINCT file_id) AS n_files, count(*) AS n_lines FROM cl GROUP BY ALL),
ws AS (SELECT language, count(*) AS n_words, count(DISTINCT word) AS n_distinct,
              avg(length(word))::DOUBLE AS mean_length, CAST(max(length(word)) AS INTEGER) AS max_length
       FROM w GROUP BY ALL)
SELECT ls.language, n_files, n_lines, coalesce(n_words, 0) AS n_words, coalesce(n_distinct, 0) AS n_distinct,
       mean_length, max_length
FROM ls LEFT JOIN ws USING (language)
"""

SHARED_VOCABULARY = CORPUS + """
, sizes AS (SELECT language, count(*) AS n FROM vocab GROUP BY ALL),
pairs AS (SELECT a.language AS language_a, b.language AS language_b, count(*) AS shared
          FROM vocab a JOIN vocab b ON a.word = b.word AND a.language < b.language GROUP BY ALL)
SELECT language_a, language_b, shared, (shared / (sa.n + sb.n - shared))::DOUBLE AS jaccard
FROM pairs JOIN sizes sa ON sa.language = language_a JOIN sizes sb ON sb.language = language_b
"""

WORDS_UNIQUE_TO_LANGUAGE = CORPUS + """
SELECT word, min(language) AS language, CAST(length(word) AS INTEGER) AS length
FROM vocab GROUP BY word HAVING count(*) = 1
"""

FILE_STATISTICS = CORPUS + r"""
, fl AS (SELECT c.file_id, c.rel_path AS path, l.line_no, l.text FROM cur c LEFT JOIN lines l USING (file_id)),
fw AS (SELECT file_id, unnest(regexp_extract_all(text, '\p{L}+')) AS word FROM fl),
wst AS (SELECT file_id, count(*) AS n_words, count(DISTINCT word) AS n_distinct,
               arg_min(word, (-length(word), word)) AS longest_word FROM fw GROUP BY ALL),
lst AS (SELECT file_id, path, count(line_no) AS n_lines,
               count(line_no) FILTER (WHERE text IS NULL OR regexp_matches(text, '^\s*$')) AS n_blank,
               CAST(coalesce(max(length(text)), 0) AS INTEGER) AS max_line_chars
        FROM fl GROUP BY ALL)
SELECT file_id, path, n_lines, n_blank, coalesce(n_words, 0) AS n_words, coalesce(n_distinct, 0) AS n_distinct,
       max_line_chars, longest_word
FROM lst LEFT JOIN wst USING (file_id)
"""

BLOCKLIST_HITS = CORPUS + """
SELECT j.term_id, j.term,
       (SELECT count(*) FROM vocab v WHERE contains(v.word, j.term)) AS n_words,
       (SELECT count(DISTINCT language) FROM vocab v WHERE contains(v.word, j.term)) AS n_languages
FROM junk_substrings j
"""

ENCODING_DAMAGE_REPORT = CORPUS + """
, fl AS (SELECT c.file_id, c.rel_path AS path, l.text FROM cur c JOIN lines l USING (file_id)),
s AS (SELECT file_id, path,
             count(*) FILTER (WHERE text IS NULL) AS n_null,
             count(*) FILTER (WHERE contains(text, chr(65533))) AS n_replacement,
             count(*) FILTER (WHERE contains(text, chr(65279))) AS n_bom,
             count(*) FILTER (WHERE regexp_matches(text, 'Ã[\\x{80}-\\x{BF}]')) AS n_mojibake
      FROM fl GROUP BY ALL)
SELECT * FROM s WHERE n_null + n_replacement + n_bom + n_mojibake > 0
"""

BOILERPLATE_LINES = CORPUS + r"""
SELECT text, count(DISTINCT file_id) AS n_files, count(DISTINCT language) AS n_languages, count(*) AS n_lines
FROM cl WHERE text IS NOT NULL AND NOT regexp_matches(text, '^\s*$')
GROUP BY text HAVING count(DISTINCT file_id) >= 5
"""

FOLDER_NAME_COLLISIONS = r"""
WITH f AS (SELECT folder_id, folder_name,
                  lower(regexp_replace(nfc_normalize(folder_name), '^\s+|\s+$', '', 'g')) AS norm_name
           FROM lang_folders)
SELECT folder_id, folder_name, norm_name, count(*) OVER (PARTITION BY norm_name) AS group_size
FROM f QUALIFY group_size >= 2
"""

MANIFEST_ENTRIES = CORPUS + r"""
, m AS (SELECT c.rel_path AS manifest_path, l.line_no, regexp_replace(l.text, '^' || chr(65279), '') AS t
        FROM cur c JOIN lines l USING (file_id) WHERE c.file_name = 'desktop.ini'),
e AS (SELECT * FROM m WHERE regexp_matches(t, '(?s)^(.*?)=@(.*),([0-9]+)$'))
SELECT manifest_path, line_no, string_split(manifest_path, '/')[1] AS language,
       regexp_extract(t, '(?s)^(.*?)=@(.*),([0-9]+)$', 1) AS file_name,
       regexp_extract(t, '(?s)^(.*?)=@(.*),([0-9]+)$', 2) AS display_name,
       TRY_CAST(regexp_extract(t, '(?s)^(.*?)=@(.*),([0-9]+)$', 3) AS INTEGER) AS icon_index
FROM e
"""

DUPLICATE_FILE_CONTENTS = CORPUS + """
, fc AS (SELECT c.file_id, c.rel_path AS path, list(struct_pack(t := l.text) ORDER BY l.line_no) AS content
         FROM cur c JOIN lines l USING (file_id) GROUP BY ALL),
g AS (SELECT file_id, path, min(file_id) OVER (PARTITION BY content) AS group_id,
             count(*) OVER (PARTITION BY content) AS group_size FROM fc)
SELECT file_id, path, group_id, group_size FROM g WHERE group_size >= 2
"""

EVENT_FEED_CLEAN = """
WITH ev AS (SELECT DISTINCT * FROM file_events)
SELECT event_id, rel_path, action, event_time, received_at,
       received_at > event_time + INTERVAL 24 HOURS AS is_late,
       coalesce(max(event_time) OVER (PARTITION BY rel_path ORDER BY received_at, event_id
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) > event_time, false)
         AS out_of_order
FROM ev
"""

RECORD_PROGRESSION = CORPUS + """
, fb AS (SELECT w.language, w.file_id, lr.modified_at, w.word, CAST(length(w.word) AS INTEGER) AS length
         FROM w JOIN lr USING (file_id)
         QUALIFY row_number() OVER (PARTITION BY w.file_id ORDER BY length(w.word) DESC, w.word) = 1),
sc AS (SELECT *, CAST(coalesce(max(length) OVER (PARTITION BY language ORDER BY modified_at, file_id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS INTEGER) AS previous_length
       FROM fb)
SELECT language, file_id, modified_at, word, length, previous_length FROM sc WHERE length > previous_length
"""

VOCABULARY_GROWTH_BY_MONTH = CORPUS + """
, fm AS (SELECT DISTINCT cl.language, cl.file_id, CAST(date_trunc('month', lr.modified_at AT TIME ZONE 'UTC') AS DATE) AS month
         FROM cl JOIN lr USING (file_id)),
fw AS (SELECT w.language, w.word, min(fm.month) AS month FROM w JOIN fm USING (file_id) GROUP BY ALL),
nw AS (SELECT language, month, count(*) AS new_words FROM fw GROUP BY ALL),
m AS (SELECT DISTINCT language, CAST(date_trunc('month', modified_at AT TIME ZONE 'UTC') AS DATE) AS month FROM lr),
j AS (SELECT m.language, m.month, coalesce(nw.new_words, 0) AS new_words FROM m LEFT JOIN nw USING (language, month))
SELECT language, month, new_words,
       CAST(sum(new_words) OVER (PARTITION BY language ORDER BY month ROWS UNBOUNDED PRECEDING) AS BIGINT) AS total_words
FROM j
"""

# Streams: every listed version in the line-reader layout counts.
STREAMED = r"""
WITH files AS (SELECT DISTINCT * FROM text_files),
lf AS (SELECT file_id, string_split(rel_path, '/')[1] AS language FROM files
       WHERE len(string_split(rel_path, '/')) = 3 AND suffix(string_split(rel_path, '/')[3], '.txt')
         AND NOT starts_with(string_split(rel_path, '/')[3], '_') AND NOT starts_with(string_split(rel_path, '/')[3], '.')),
sw AS (SELECT DISTINCT lf.language, unnest(regexp_extract_all(l.text, '\p{L}+')) AS word
       FROM text_lines l JOIN lf USING (file_id))
"""

STREAMING_LONGEST_WORDS = STREAMED + """
SELECT language, word, CAST(length(word) AS INTEGER) AS length FROM sw
QUALIFY row_number() OVER (PARTITION BY language ORDER BY length(word) DESC, word) = 1
"""

STREAMING_VOCABULARY_SIZE = STREAMED + """
SELECT language, count(*) AS n_distinct FROM sw GROUP BY ALL
"""

DAILY_CHANGE_COUNTS_STREAM = """
WITH ev AS (SELECT DISTINCT event_id, action, event_time FROM file_events)
SELECT CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS day, action, count(*) AS n_events FROM ev GROUP BY ALL
"""

INCREMENTAL_LONGEST_WORDS_REFRESH = r"""
WITH ev AS (SELECT DISTINCT * FROM file_events),
last AS (SELECT * FROM ev
         QUALIFY row_number() OVER (PARTITION BY rel_path
                                    ORDER BY event_time DESC, action = 'deleted' DESC, event_id DESC) = 1),
v AS (SELECT file_id, string_split(rel_path, '/')[1] AS language FROM last
      WHERE action <> 'deleted' AND len(string_split(rel_path, '/')) = 3
        AND suffix(string_split(rel_path, '/')[3], '.txt')
        AND NOT starts_with(string_split(rel_path, '/')[3], '_') AND NOT starts_with(string_split(rel_path, '/')[3], '.')),
w AS (SELECT DISTINCT language, unnest(regexp_extract_all(text, '\p{L}+')) AS word FROM text_lines JOIN v USING (file_id)),
best AS (SELECT language, word, CAST(length(word) AS INTEGER) AS length FROM w
         QUALIFY row_number() OVER (PARTITION BY language ORDER BY length(word) DESC, word) = 1)
SELECT CAST(row_number() OVER (ORDER BY length DESC, language) AS INTEGER) AS rank, language, word, length FROM best
"""

RUN_LANGUAGE_RESOLUTION = CORPUS + r"""
, req AS (SELECT DISTINCT run_id, unnest(languages) AS requested FROM analysis_runs WHERE len(languages) > 0),
fx AS (SELECT folder_name, min(folder_id) AS folder_id FROM lang_folders GROUP BY ALL),
fw AS (SELECT DISTINCT language FROM w),
nr AS (SELECT lower(regexp_replace(nfc_normalize(folder_name), '^\s+|\s+$', '', 'g')) AS k,
              min(folder_name) AS suggestion FROM lang_folders GROUP BY ALL)
SELECT r.run_id, r.requested, fx.folder_id,
       CASE WHEN r.requested IS NULL THEN 'null'
            WHEN fx.folder_id IS NOT NULL AND r.requested IN (SELECT language FROM fw) THEN 'ok'
            WHEN fx.folder_id IS NOT NULL THEN 'empty'
            WHEN nr.suggestion IS NOT NULL THEN 'near' ELSE 'unknown' END AS status,
       CASE WHEN fx.folder_id IS NULL AND r.requested IS NOT NULL THEN nr.suggestion END AS suggestion
FROM req r
LEFT JOIN fx ON fx.folder_name = r.requested
LEFT JOIN nr ON nr.k = lower(regexp_replace(nfc_normalize(r.requested), '^\s+|\s+$', '', 'g'))
"""

MANIFEST_RECONCILIATION = CORPUS + r"""
, tf AS (SELECT * FROM cur WHERE len(segs) = 3 AND segs[2] = 'TXT'),
langs AS (SELECT DISTINCT language FROM tf WHERE segs[3] = 'desktop.ini'),
m AS (SELECT tf.language, regexp_replace(l.text, '^' || chr(65279), '') AS t
      FROM tf JOIN lines l USING (file_id) WHERE tf.segs[3] = 'desktop.ini'),
listed AS (SELECT DISTINCT language, regexp_extract(t, '(?s)^(.*?)=@(.*),([0-9]+)$', 1) AS file_name
           FROM m WHERE regexp_matches(t, '(?s)^(.*?)=@(.*),([0-9]+)$')),
present AS (SELECT DISTINCT language, segs[3] AS file_name FROM tf
            WHERE segs[3] <> 'desktop.ini' AND language IN (SELECT language FROM langs))
SELECT coalesce(l.language, p.language) AS language, coalesce(l.file_name, p.file_name) AS file_name,
       CASE WHEN p.file_name IS NULL THEN 'missing' ELSE 'unlisted' END AS status
FROM listed l FULL OUTER JOIN present p ON l.language = p.language AND l.file_name = p.file_name
WHERE l.file_name IS NULL OR p.file_name IS NULL
"""

# The documents table as a corpus.
DOCUMENTS = r"""
WITH t AS (SELECT lang AS language, doc_id, regexp_extract_all(text, '\p{L}+') AS ws FROM (SELECT DISTINCT * FROM documents)),
w AS (SELECT language, doc_id, unnest(ws) AS word FROM t),
s AS (SELECT *, CAST(length(word) AS INTEGER) AS length FROM w),
best AS (SELECT DISTINCT language, word, length FROM s
         QUALIFY row_number() OVER (PARTITION BY language ORDER BY length DESC, word) = 1)
"""

LONGEST_WORD = DOCUMENTS + "SELECT language, word, length FROM best"

SELECT_LANGUAGES = DOCUMENTS + "SELECT language, word, length FROM best WHERE language IN ('de', 'fr')"

SKIP_EMPTY_LANGUAGES = DOCUMENTS + """
SELECT language FROM (VALUES ('de'), ('en'), ('xx')) req(language) WHERE language IN (SELECT language FROM t)
"""

EXCLUDE_WORDS = DOCUMENTS + """
SELECT language, word, length FROM s WHERE NOT contains(word, 'tion') AND NOT contains(word, 'sch')
QUALIFY row_number() OVER (PARTITION BY language ORDER BY length DESC, word) = 1
"""

ONE_LANGUAGE_PER_LENGTH = DOCUMENTS + """
SELECT language, word, length FROM best QUALIFY row_number() OVER (PARTITION BY length ORDER BY language DESC) = 1
"""

RANK_LANGUAGES = DOCUMENTS + """
SELECT language, word, length, CAST(row_number() OVER (ORDER BY length DESC, language NULLS LAST) AS INTEGER) AS rank
FROM best
"""

REPORT_RANKED = DOCUMENTS + "SELECT concat_ws(' - ', coalesce(language, '?'), word, CAST(length AS VARCHAR)) AS line FROM best"

REPORT_LABELLED = DOCUMENTS + """
SELECT 'Sprache:' || coalesce(language, '?') || ' Längstes Wort:' || word || ' Länge: ' || CAST(length AS VARCHAR) AS line FROM best
"""

DOCUMENTS_VOCABULARY_SIZES = DOCUMENTS + """
SELECT language, count(*) AS n_words, count(DISTINCT word) AS n_distinct FROM w GROUP BY ALL
"""

LONGEST_WORDS_BY_SOURCE = r"""
WITH w AS (SELECT DISTINCT source, lang AS language, unnest(regexp_extract_all(text, '\p{L}+')) AS word FROM documents),
b AS (SELECT source, language, word, CAST(length(word) AS INTEGER) AS length FROM w
      QUALIFY row_number() OVER (PARTITION BY source, language ORDER BY length(word) DESC, word) = 1)
SELECT source, CAST(row_number() OVER (PARTITION BY source ORDER BY length DESC, language NULLS LAST) AS INTEGER) AS rank,
       language, word, length
FROM b
"""

FILE_VERSION_HISTORY = """
SELECT event_id, rel_path, file_id, version_no, valid_from, valid_to, ended_by FROM (
  SELECT *, event_time AS valid_from, lead(event_time) OVER p AS valid_to, lead(action) OVER p AS ended_by,
         CAST(count(*) FILTER (action <> 'deleted') OVER p AS INTEGER) AS version_no
  FROM (SELECT DISTINCT * FROM file_events)
  WINDOW p AS (PARTITION BY rel_path ORDER BY event_time, event_id))
WHERE action <> 'deleted'
"""

STALE_LISTING_REPORT = """
WITH scan AS (
  SELECT DISTINCT * FROM size_scans
  QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY scanned_at DESC, scan_id DESC) = 1),
ln AS (SELECT file_id, sum(coalesce(strlen(text), 0) + 1) AS n FROM (SELECT DISTINCT * FROM text_lines) GROUP BY file_id)
SELECT * FROM (
  SELECT f.file_id, f.rel_path, CASE WHEN scan.file_id IS NULL THEN f.size_bytes ELSE scan.size_bytes END AS listed_bytes,
         CAST(coalesce(ln.n, 0) AS BIGINT) AS actual_bytes, scan.scanned_at
  FROM (SELECT DISTINCT * FROM text_files) f LEFT JOIN scan USING (file_id) LEFT JOIN ln USING (file_id))
WHERE listed_bytes <> actual_bytes
"""

AUTHOR_LONGEST_WORDS = CORPUS + r"""
, named AS (
  SELECT *, string_split(regexp_replace(regexp_replace(string_split(path, '/')[-1], '\.txt$', ''), ' \([0-9]+\)$', ''), ' - ') AS parts
  FROM w),
a AS (SELECT *, parts[-1] AS author, list_slice(parts, 1, -2) AS title FROM named WHERE len(parts) > 1 AND parts[-1] <> '')
SELECT CAST(row_number() OVER (ORDER BY max(length(word)) DESC, author) AS INTEGER) AS rank, author,
       count(DISTINCT (language, title)) AS n_works, count(DISTINCT file_id) AS n_files, count(DISTINCT language) AS n_languages,
       arg_min(word, (-length(word), word)) AS word, CAST(max(length(word)) AS INTEGER) AS length
FROM a GROUP BY author
"""

# Word occurrences with each word in lower case; a capital sigma at the end becomes a final one.
LOWER = CORPUS + r"""
, lw AS (SELECT language, file_id, line_no, pos, lower(regexp_replace(word, '(.)Σ$', '\1ς')) AS word FROM w)
"""

SPELLING_CORRECTION_CANDIDATES = LOWER + """
, c AS (SELECT language, word, count(*) AS n, min(file_id) AS file_id, min(line_no) AS line_no FROM lw GROUP BY ALL),
cut AS (SELECT language, word, n, i, substring(word, 1, i - 1) || substring(word, i + 1) AS rest
        FROM (SELECT *, unnest(range(1, length(word) + 1)) AS i FROM c WHERE n >= 20 OR n = 1 AND length(word) >= 5)),
pairs AS (
  SELECT a.language, a.word, b.word AS correction FROM cut a JOIN cut b USING (language, i, rest) WHERE a.n = 1 AND b.n >= 20
  UNION SELECT a.language, a.word, b.word FROM cut a JOIN c b ON a.language = b.language AND a.rest = b.word WHERE a.n = 1 AND b.n >= 20
  UNION SELECT a.language, a.word, b.word FROM c a JOIN cut b ON a.language = b.language AND b.rest = a.word
        WHERE a.n = 1 AND length(a.word) >= 5 AND b.n >= 20)
SELECT p.language, p.word, any_value(s.file_id) AS file_id, any_value(s.line_no) AS line_no,
       arg_min(p.correction, (-f.n, p.correction)) AS correction, max(f.n) AS occurrences, count(*) AS n_corrections
FROM pairs p JOIN c s ON s.language = p.language AND s.word = p.word JOIN c f ON f.language = p.language AND f.word = p.correction
GROUP BY p.language, p.word
"""

WORD_COLLOCATIONS = LOWER + """
, p AS (SELECT a.language, a.word AS first_word, b.word AS second_word, count(*) AS n
        FROM lw a JOIN lw b ON a.file_id = b.file_id AND a.line_no = b.line_no AND b.pos = a.pos + 1 GROUP BY ALL)
SELECT * FROM (
  SELECT language, first_word, second_word, n AS occurrences,
         round(log2(CAST(n AS DOUBLE) * sum(n) OVER (PARTITION BY language)
                    / (CAST(sum(n) OVER (PARTITION BY language, first_word) AS DOUBLE) * sum(n) OVER (PARTITION BY language, second_word))), 6) AS score
  FROM p)
WHERE occurrences >= 10
"""

FILE_KEYWORDS = LOWER + """
, c AS (SELECT language, file_id, word, count(*) AS occurrences FROM lw GROUP BY ALL),
sizes AS (SELECT language, count(DISTINCT file_id) AS n FROM c GROUP BY ALL),
s AS (SELECT c.*, round(occurrences * ln(CAST(sizes.n AS DOUBLE) / count(*) OVER (PARTITION BY c.language, word)), 6) AS score FROM c JOIN sizes USING (language))
SELECT file_id, language, CAST(row_number() OVER (PARTITION BY file_id ORDER BY score DESC, word) AS INTEGER) AS rank, word, occurrences, score
FROM s WHERE score > 0 QUALIFY rank <= 10
"""

FILE_VERSION_CHANGES = """
WITH v AS (SELECT file_id, rel_path, lag(file_id) OVER (PARTITION BY rel_path ORDER BY modified_at, file_id) AS previous_file_id
           FROM (SELECT DISTINCT * FROM text_files)),
c AS (SELECT file_id, text, count(*) AS n FROM (SELECT DISTINCT * FROM text_lines) GROUP BY ALL),
d AS (
  SELECT file_id, text, max(CASE WHEN new THEN n ELSE 0 END) AS a, max(CASE WHEN new THEN 0 ELSE n END) AS b
  FROM (SELECT v.file_id, text, n, true AS new FROM v JOIN c USING (file_id) WHERE previous_file_id IS NOT NULL
        UNION ALL SELECT v.file_id, text, n, false FROM v JOIN c ON c.file_id = v.previous_file_id)
  GROUP BY ALL)
SELECT v.file_id, v.previous_file_id, v.rel_path, CAST(coalesce(sum(greatest(a - b, 0)), 0) AS BIGINT) AS added,
       CAST(coalesce(sum(greatest(b - a, 0)), 0) AS BIGINT) AS removed, CAST(coalesce(sum(least(a, b)), 0) AS BIGINT) AS kept
FROM v LEFT JOIN d USING (file_id) WHERE previous_file_id IS NOT NULL GROUP BY ALL
"""

TEXT_FOLDER_PUBLICATION = CORPUS + r"""
, u AS (SELECT language, word, CAST(length(word) + length(regexp_replace(word, '[^\x{10000}-\x{10FFFF}]', '', 'g')) AS INTEGER) AS length FROM w),
b AS (SELECT language, count(*) AS n_words, arg_min(word, (-length, word)) AS word, max(length) AS length FROM u GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY length DESC, language) AS INTEGER) AS rank, language, n_words, word, length,
       concat_ws(' - ', language, word, CAST(length AS VARCHAR)) AS line
FROM b
"""

EDIT_SESSIONS_STREAM = """
WITH e AS (SELECT DISTINCT event_id, rel_path, event_time FROM file_events),
b AS (SELECT *, CASE WHEN event_time - INTERVAL 90 DAY <= lag(event_time) OVER p THEN 0 ELSE 1 END AS begins FROM e
      WINDOW p AS (PARTITION BY rel_path ORDER BY event_time)),
g AS (SELECT *, sum(begins) OVER (PARTITION BY rel_path ORDER BY event_time, begins DESC ROWS UNBOUNDED PRECEDING) AS number FROM b)
SELECT rel_path, min(event_time) AS first_event, max(event_time) AS last_event, count(*) AS n_events FROM g GROUP BY rel_path, number
"""

UNSCANNED_FILES_STREAM = """
WITH newest AS (SELECT greatest((SELECT max(event_time) FROM file_events), (SELECT max(scanned_at) FROM size_scans)) AS t)
SELECT DISTINCT event_id, file_id, rel_path, event_time FROM file_events e, newest
WHERE action <> 'deleted' AND event_time < newest.t - INTERVAL 30 DAY
  AND NOT EXISTS (SELECT 1 FROM size_scans s WHERE s.file_id = e.file_id AND s.size_bytes IS NOT NULL
                  AND s.scanned_at >= e.event_time AND s.scanned_at <= e.event_time + INTERVAL 30 DAY)
"""

PHRASE_OCCURRENCES = LOWER + r"""
, names AS (SELECT language, string_split(regexp_replace(regexp_replace(segs[3], '\.txt$', ''), ' \([0-9]+\)$', ''), ' - ') AS parts FROM lr),
titles AS (SELECT language, regexp_extract_all(array_to_string(list_slice(parts, 1, -2), ' - '), '\p{L}+') AS ws FROM names WHERE len(parts) > 1 AND parts[-1] <> ''),
phrases AS (SELECT DISTINCT language, list_transform(ws, lambda x: lower(regexp_replace(x, '(.)Σ$', '\1ς'))) AS ws FROM titles WHERE len(ws) >= 2),
found AS (SELECT language, file_id, line_no, list(word ORDER BY pos) AS line FROM lw GROUP BY ALL)
SELECT w.language, array_to_string(p.ws, ' ') AS phrase, w.file_id, w.line_no, w.pos
FROM lw w JOIN phrases p ON p.language = w.language AND p.ws[1] = w.word JOIN found f ON f.file_id = w.file_id AND f.line_no = w.line_no
WHERE list_slice(f.line, w.pos + 1, w.pos + len(p.ws)) = p.ws
"""

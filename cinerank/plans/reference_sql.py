"""Reference SQL (DuckDB dialect) for the jobs whose result can be stated in SQL.

Each query reads the input tables as views named after them and states
independently what the matching job returns; the tests compare the two.
The chains are built from shared common table expressions.
"""

from __future__ import annotations

# White space stripped from checkpoint lines and genre pieces.
_WS = "' ' || chr(9) || chr(13) || chr(10)"

CATALOG = """
catalog AS (
  SELECT b.tconst AS imdb_id, b.primaryTitle AS title, CAST(b.startYear AS INTEGER) AS year,
         b.genres, r.averageRating AS imdb_rating, CAST(r.numVotes AS BIGINT) AS imdb_votes
  FROM title_basics b JOIN title_ratings r ON b.tconst = r.tconst
  WHERE b.titleType = 'movie' AND r.numVotes >= 1000)"""

CHECKPOINT = f"""
ckpt AS (
  SELECT trim(line, {_WS}) AS imdb_id FROM processed_ids WHERE trim(line, {_WS}) <> '')"""

RECORDS = """
recs0 AS (
  SELECT imdb_id, fetched_at, raw,
         CASE WHEN json_valid(raw) THEN json_type(raw) = 'OBJECT' ELSE false END AS is_object
  FROM fetch_records),
recs AS (
  SELECT *, CASE WHEN is_object THEN coalesce(json_type(raw, '$.Response') = 'VARCHAR'
                 AND json_extract_string(raw, '$.Response') = 'False', false) ELSE false END AS is_error
  FROM recs0),
latest AS (
  SELECT imdb_id, fetched_at, raw, is_error FROM (
    SELECT *, row_number() OVER (PARTITION BY imdb_id ORDER BY is_error, fetched_at DESC, raw) AS rn
    FROM recs WHERE is_object) WHERE rn = 1)"""

ENRICHED = CATALOG + "," + RECORDS + """,
enriched AS (
  SELECT c.*,
         json_extract_string(l.raw, '$.Runtime') AS Runtime,
         json_extract_string(l.raw, '$.Director') AS Director,
         json_extract_string(l.raw, '$.Actors') AS Actors,
         json_extract_string(l.raw, '$.Plot') AS Plot,
         json_extract_string(l.raw, '$.Country') AS Country,
         json_extract_string(l.raw, '$.Language') AS Language
  FROM catalog c JOIN latest l ON c.imdb_id = l.imdb_id)"""

GENRES = ENRICHED + f""",
genre_rows AS (
  SELECT imdb_id, genre FROM (
    SELECT imdb_id, trim(unnest(string_split(genres, ',')), {_WS}) AS genre
    FROM enriched WHERE genres IS NOT NULL) WHERE genre <> ''),
genre_counts AS (SELECT genre, count(*) AS n_rows FROM genre_rows GROUP BY genre),
top_genres AS (
  SELECT CAST(row_number() OVER (ORDER BY n_rows DESC, genre) AS INTEGER) AS genre_rank, genre, n_rows
  FROM genre_counts ORDER BY n_rows DESC, genre LIMIT 15),
decades AS (
  SELECT DISTINCT CAST(floor(year / 10) * 10 AS INTEGER) AS decade FROM enriched WHERE year IS NOT NULL)"""

QUERIES = GENRES + """,
g AS (SELECT genre_rank - 1 AS gi, genre FROM top_genres),
d AS (SELECT row_number() OVER (ORDER BY decade) - 1 AS di, decade FROM decades),
dims AS (SELECT (SELECT count(*) FROM g) AS ng, (SELECT count(*) FROM d) AS nd),
t1(t, tpl, emphasis) AS (VALUES (0, 'best # movies', 'rating'), (1, 'top rated # movies', 'rating'),
                                (2, 'classic # movies', 'neutral'), (3, 'popular # movies', 'popularity')),
t2(t, tpl, emphasis) AS (VALUES (0, 'best # movies from the @s', 'rating'),
                                (1, 'popular # movies from the @s', 'popularity')),
t3(t, tpl, intent) AS (VALUES (0, 'feel good # movies', 'mood_feel_good'), (1, 'dark # movies', 'mood_dark'),
                              (2, 'family friendly # movies', 'mood_family')),
queries AS (
  SELECT CAST(4 * gi + t + 1 AS BIGINT) AS query_id, replace(tpl, '#', lower(genre)) AS query_text,
         'genre_only' AS intent_type, genre, CAST(NULL AS INTEGER) AS decade, emphasis
  FROM g, t1
  UNION ALL
  SELECT CAST(4 * ng + 2 * (gi * nd + di) + t + 1 AS BIGINT),
         replace(replace(tpl, '#', lower(genre)), '@', CAST(decade AS VARCHAR)),
         'genre_decade', genre, decade, emphasis
  FROM g, d, t2, dims
  UNION ALL
  SELECT CAST(4 * ng + 2 * ng * nd + 3 * gi + t + 1 AS BIGINT), replace(tpl, '#', lower(genre)),
         intent, genre, CAST(NULL AS INTEGER), 'neutral'
  FROM g, t3, dims)"""

VECTORS = """
mv AS (
  SELECT imdb_id, title, embedding,
         coalesce(embedding IS NOT NULL AND len(embedding) = 384
                  AND list_bool_and(list_transform(embedding, lambda x: NOT isnan(x) AND NOT isinf(x))), false) AS valid
  FROM movie_vectors),
mv_distinct AS (SELECT DISTINCT imdb_id, title, embedding FROM mv WHERE valid),
vt_status AS (
  SELECT m.imdb_id, CASE WHEN count(v.imdb_id) = 0 THEN 'invalid'
                         WHEN count(DISTINCT v.title || '|' || CAST(v.embedding AS VARCHAR)) > 1 THEN 'conflict'
                         ELSE 'ok' END AS status
  FROM (SELECT DISTINCT imdb_id FROM movie_vectors) m LEFT JOIN mv_distinct v ON m.imdb_id = v.imdb_id
  GROUP BY m.imdb_id),
vt AS (
  SELECT v.imdb_id, any_value(v.title) AS title, any_value(v.embedding) AS embedding
  FROM mv_distinct v JOIN vt_status s ON v.imdb_id = s.imdb_id AND s.status = 'ok'
  GROUP BY v.imdb_id)"""

UNIT = """
vt_unit AS (
  SELECT imdb_id, list_transform(e, lambda x: x / (sqrt(list_sum(list_transform(e, lambda y: y * y))) + 1e-9)) AS u
  FROM (SELECT imdb_id, CAST(embedding AS DOUBLE[]) AS e FROM vt)),
qv_unit AS (
  SELECT text, list_transform(e, lambda x: x / (sqrt(list_sum(list_transform(e, lambda y: y * y))) + 1e-9)) AS u
  FROM (SELECT text, CAST(embedding AS DOUBLE[]) AS e FROM query_vectors WHERE len(embedding) = 384))"""

SCORES = QUERIES + "," + VECTORS + "," + UNIT + """,
scores AS (
  SELECT q.query_id, m.imdb_id, list_dot_product(qu.u, m.u) AS sim
  FROM queries q JOIN qv_unit qu ON q.query_text = qu.text
  CROSS JOIN vt_unit m
  WHERE m.imdb_id IN (SELECT imdb_id FROM enriched))"""

CANDIDATES = SCORES + """,
cands AS (
  SELECT s.query_id, q.query_text, s.imdb_id, e.title, s.sim AS sim_embedding, e.imdb_rating,
         ln(1 + e.imdb_votes) AS imdb_votes_log, e.year, e.genres, q.emphasis
  FROM (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY sim DESC, imdb_id) AS rn FROM scores) s
  JOIN queries q ON s.query_id = q.query_id JOIN enriched e ON s.imdb_id = e.imdb_id
  WHERE rn <= 100)"""

LTR = CANDIDATES + """,
scored AS (
  SELECT *, CASE emphasis WHEN 'rating' THEN 0.4 WHEN 'popularity' THEN 0.3 ELSE 0.2 END * sim_embedding
          + CASE emphasis WHEN 'rating' THEN 0.4 WHEN 'popularity' THEN 0.2 ELSE 0.6 END * (imdb_rating / 10.0)
          + CASE emphasis WHEN 'rating' THEN 0.2 WHEN 'popularity' THEN 0.5 ELSE 0.2 END * (imdb_votes_log / 15.0)
          AS rel_score
  FROM cands),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY rel_score DESC, imdb_id) - 1 AS r,
         count(*) OVER (PARTITION BY query_id) AS n
  FROM scored),
ltr AS (
  SELECT query_id, query_text, imdb_id, title, sim_embedding, imdb_rating, imdb_votes_log, year, genres,
         rel_score, CAST(4 - least(4, floor(r / greatest(1, floor(n / 5)))) AS INTEGER) AS label
  FROM ranked)"""

SPLIT = LTR + """,
sizes AS (SELECT query_id, count(*) AS n_rows FROM ltr GROUP BY query_id),
ordered AS (
  SELECT *, row_number() OVER (ORDER BY md5('0:' || CAST(query_id AS VARCHAR)), query_id) AS pos,
         count(*) OVER () AS n FROM sizes),
split AS (
  SELECT query_id, CASE WHEN pos > n - floor(n * (1.0::DOUBLE - 0.8::DOUBLE)) THEN 'test' ELSE 'train' END AS split,
         n_rows FROM ordered)"""


def _ndcg(src: str, k: int, name: str) -> str:
    return f"""
{name} AS (
  SELECT query_id,
         sum(CASE WHEN p <= {k} THEN label / log2(p + 1) ELSE 0 END) AS dcg,
         sum(CASE WHEN i <= {k} THEN label / log2(i + 1) ELSE 0 END) AS ideal_dcg
  FROM (SELECT query_id, CAST(label AS DOUBLE) AS label,
               row_number() OVER (PARTITION BY query_id ORDER BY sim_embedding DESC, imdb_id) AS p,
               row_number() OVER (PARTITION BY query_id ORDER BY label DESC, imdb_id) AS i
        FROM {src})
  GROUP BY query_id)"""


# Vector updates: per id the latest valid update wins (then smallest title,
# then smallest embedding); ids without one keep their collection row.
UPSERTED = """
upd AS (
  SELECT imdb_id, title, embedding, updated_at FROM vector_updates
  WHERE coalesce(len(embedding) = 384
                 AND list_bool_and(list_transform(embedding, lambda x: NOT isnan(x) AND NOT isinf(x))), false)),
winner AS (
  SELECT imdb_id, title, embedding FROM (
    SELECT *, row_number() OVER (PARTITION BY imdb_id ORDER BY updated_at DESC, title, embedding) AS rn
    FROM upd) WHERE rn = 1),
upserted AS (
  SELECT imdb_id, title, embedding FROM vt WHERE imdb_id NOT IN (SELECT imdb_id FROM winner)
  UNION ALL SELECT imdb_id, title, embedding FROM winner)"""

# Hourly search volume over distinct (request_id, attempt) pairs.
HOURLY_VOLUME = """WITH
pairs AS (SELECT DISTINCT request_id, attempt, status, date_trunc('hour', received_at) AS hour
          FROM search_responses)
SELECT hour, count(*) AS n_attempts, count(*) FILTER (WHERE attempt = 1) AS n_requests,
       count(*) FILTER (WHERE status NOT BETWEEN 200 AND 299) AS n_errors
FROM pairs GROUP BY hour"""


def _with(body: str, select: str) -> str:
    return "WITH" + body + "\n" + select


_REPORT_KS = (5, 10, 15)

_REPORT = SPLIT + """,
test AS (SELECT * FROM ltr WHERE query_id IN (SELECT query_id FROM split WHERE split = 'test')),
pred AS (SELECT CAST(label AS DOUBLE) AS g, row_number() OVER (ORDER BY sim_embedding DESC, query_id, imdb_id) AS p FROM test),
ideal AS (SELECT CAST(label AS DOUBLE) AS g, row_number() OVER (ORDER BY label DESC, query_id, imdb_id) AS p FROM test)""" + "".join(
    "," + _ndcg("test", k, f"nd{k}") for k in _REPORT_KS)

_REPORT_SELECT = "\nUNION ALL\n".join(f"""
SELECT {k} AS k,
  CASE WHEN (SELECT sum(g / log2(p + 1)) FROM ideal WHERE p <= {k}) > 0
       THEN (SELECT sum(g / log2(p + 1)) FROM pred WHERE p <= {k}) / (SELECT sum(g / log2(p + 1)) FROM ideal WHERE p <= {k})
       ELSE 0 END AS pooled,
  (SELECT avg(CASE WHEN ideal_dcg > 0 THEN dcg / ideal_dcg ELSE 0 END) FROM nd{k}) AS mean_per_query,
  (SELECT count(*) FROM nd{k}) AS n_queries""" for k in _REPORT_KS)

# Reference SQL of the build_catalog job.
BUILD_CATALOG_SQL = _with(CATALOG, "SELECT * FROM catalog")

# Reference SQL of the pending_fetch_ids job.
PENDING_FETCH_IDS_SQL = _with(CATALOG + "," + CHECKPOINT,
                               "SELECT imdb_id FROM catalog WHERE imdb_id NOT IN (SELECT imdb_id FROM ckpt)")

# Reference SQL of the fetch_progress job.
FETCH_PROGRESS_SQL = _with(CATALOG + "," + CHECKPOINT, """SELECT
  (SELECT count(*) FROM catalog) AS total_ids,
  (SELECT count(DISTINCT imdb_id) FROM ckpt) AS processed_ids,
  (SELECT count(*) FROM catalog WHERE imdb_id NOT IN (SELECT imdb_id FROM ckpt)) AS remaining_ids""")

# Reference SQL of the reconcile_checkpoint job.
RECONCILE_CHECKPOINT_SQL = _with(RECORDS, "SELECT DISTINCT imdb_id FROM recs WHERE is_object")

# Reference SQL of the invalid_fetch_records job.
INVALID_FETCH_RECORDS_SQL = _with(RECORDS, "SELECT imdb_id, fetched_at, raw FROM recs WHERE NOT is_object")

# Reference SQL of the latest_fetch_records job.
LATEST_FETCH_RECORDS_SQL = _with(RECORDS, "SELECT imdb_id, fetched_at, raw, is_error FROM latest")

# Reference SQL of the extract_metadata job.
EXTRACT_METADATA_SQL = _with(RECORDS, """SELECT imdb_id,
  json_extract_string(raw, '$.Runtime') AS Runtime, json_extract_string(raw, '$.Director') AS Director,
  json_extract_string(raw, '$.Actors') AS Actors, json_extract_string(raw, '$.Plot') AS Plot,
  json_extract_string(raw, '$.Country') AS Country, json_extract_string(raw, '$.Language') AS Language
FROM recs WHERE is_object""")

# Reference SQL of the enrich_catalog job.
ENRICH_CATALOG_SQL = _with(ENRICHED, "SELECT * FROM enriched")

# Reference SQL of the metadata_completeness job.
METADATA_COMPLETENESS_SQL = _with(ENRICHED, "\nUNION ALL\n".join(f"""SELECT '{f}' AS field, count(*) AS n_movies,
  count(*) FILTER (WHERE {f} IS NULL) AS n_null,
  count(*) FILTER (WHERE trim({f}, {_WS} || chr(12) || chr(11)) = 'N/A') AS n_na,
  count(*) - count(*) FILTER (WHERE {f} IS NULL) - count(*) FILTER (WHERE trim({f}, {_WS} || chr(12) || chr(11)) = 'N/A') AS n_value
FROM enriched""" for f in ["Runtime", "Director", "Actors", "Plot", "Country", "Language"]))

# Reference SQL of the fetch_error_report job.
FETCH_ERROR_REPORT_SQL = _with(RECORDS, """SELECT CASE WHEN json_type(r.raw, '$.Error') = 'VARCHAR'
              THEN json_extract_string(r.raw, '$.Error') END AS error,
  count(*) AS n_records, count(DISTINCT r.imdb_id) AS n_ids,
  count(DISTINCT CASE WHEN l.is_error THEN r.imdb_id END) AS n_unresolved
FROM recs r LEFT JOIN latest l ON r.imdb_id = l.imdb_id
WHERE r.is_error GROUP BY 1""")

# Reference SQL of the fetch_activity_daily job.
FETCH_ACTIVITY_DAILY_SQL = _with(RECORDS + """,
firsts AS (SELECT imdb_id, min(fetched_at) AS f FROM fetch_records GROUP BY imdb_id)""", """SELECT
  CAST(timezone('UTC', r.fetched_at) AS DATE) AS day, count(*) AS n_rows,
  count(*) FILTER (WHERE is_object AND NOT is_error) AS n_success,
  count(*) FILTER (WHERE is_error) AS n_error, count(*) FILTER (WHERE NOT is_object) AS n_invalid,
  count(*) FILTER (WHERE r.fetched_at > f.f) AS n_refetch
FROM recs r JOIN firsts f ON r.imdb_id = f.imdb_id GROUP BY 1""")

# Reference SQL of the catalog_by_decade job.
CATALOG_BY_DECADE_SQL = _with(CATALOG, """SELECT CAST(floor(year / 10) * 10 AS INTEGER) AS decade,
  count(*) AS n_movies, avg(imdb_rating) AS avg_rating, CAST(sum(imdb_votes) AS BIGINT) AS total_votes,
  max(imdb_votes) AS max_votes
FROM catalog GROUP BY 1""")

# Reference SQL of the genre_decade_counts job.
GENRE_DECADE_COUNTS_SQL = _with(CATALOG + f""",
gr AS (SELECT imdb_id, year, trim(unnest(string_split(genres, ',')), {_WS}) AS genre
       FROM catalog WHERE genres IS NOT NULL)""", """SELECT genre, CAST(floor(year / 10) * 10 AS INTEGER) AS decade,
  count(DISTINCT imdb_id) AS n_movies
FROM gr WHERE genre <> '' GROUP BY 1, 2""")

# Reference SQL of the movie_features job.
MOVIE_FEATURES_SQL = _with(ENRICHED + """,
stats AS (SELECT avg(year) AS m, stddev_samp(year) AS s FROM enriched)""", """SELECT imdb_id,
  title || '. ' || Plot AS full_sentence, ln(1 + imdb_votes) AS imdb_votes_log,
  CASE WHEN s > 0 THEN (year - m) / s END AS year_norm,
  CAST(2025 - year AS INTEGER) AS movie_age, CAST(length(Plot) AS INTEGER) AS plot_length,
  CAST(CASE WHEN genres IS NULL THEN NULL WHEN contains(genres, 'Action') THEN 1 ELSE 0 END AS TINYINT) AS genre_action
FROM enriched, stats""")

# Reference SQL of the explode_genres job.
EXPLODE_GENRES_SQL = _with(GENRES, "SELECT imdb_id, genre FROM genre_rows")

# Reference SQL of the genre_counts job.
GENRE_COUNTS_SQL = _with(GENRES, "SELECT * FROM genre_counts")

# Reference SQL of the top_genres job.
TOP_GENRES_SQL = _with(GENRES, "SELECT * FROM top_genres")

# Reference SQL of the year_range job.
YEAR_RANGE_SQL = _with(ENRICHED, "SELECT min(year) AS min_year, max(year) AS max_year FROM enriched")

# Reference SQL of the distinct_decades job.
DISTINCT_DECADES_SQL = _with(GENRES, "SELECT decade FROM decades")

# Reference SQL of the genre_slots job.
GENRE_SLOTS_SQL = _with(ENRICHED, "SELECT imdb_id, " + ", ".join(
        f"string_split(genres, ',')[{i + 1}] AS genre_{i}" for i in range(11)) + " FROM enriched")

# Reference SQL of the synthetic_queries job.
SYNTHETIC_QUERIES_SQL = _with(QUERIES, "SELECT * FROM queries")

# Reference SQL of the build_vector_table job.
BUILD_VECTOR_TABLE_SQL = _with(VECTORS, "SELECT imdb_id, title, embedding FROM vt")

# Reference SQL of the normalize_vectors job.
NORMALIZE_VECTORS_SQL = _with(VECTORS, """SELECT imdb_id,
  list_transform(e, lambda x: x / (sqrt(list_sum(list_transform(e, lambda y: y * y))) + 1e-9)) AS unit,
  sqrt(list_sum(list_transform(e, lambda y: y * y))) AS norm
FROM (SELECT imdb_id, CAST(embedding AS DOUBLE[]) AS e FROM vt)""")

# Reference SQL of the check_embeddings job.
CHECK_EMBEDDINGS_SQL = _with(ENRICHED + "," + VECTORS, """SELECT
  (SELECT count(*) FROM enriched) AS n_movies,
  (SELECT count(DISTINCT imdb_id) FROM movie_vectors) AS n_vector_ids,
  (SELECT count(*) FROM enriched WHERE imdb_id IN (SELECT imdb_id FROM vt)) AS n_usable,
  (SELECT count(*) FROM enriched WHERE imdb_id NOT IN (SELECT imdb_id FROM movie_vectors)) AS n_missing,
  (SELECT count(DISTINCT imdb_id) FROM movie_vectors WHERE imdb_id NOT IN (SELECT imdb_id FROM enriched)) AS n_orphan,
  (SELECT count(*) FROM movie_vectors WHERE embedding IS NOT NULL AND len(embedding) <> 384) AS n_bad_size,
  (SELECT count(*) FROM movie_vectors WHERE embedding IS NULL) AS n_null,
  (SELECT count(*) FROM vt_status WHERE status = 'conflict') AS n_conflict""")

# Reference SQL of the cosine_scores job.
COSINE_SCORES_SQL = _with(SCORES, "SELECT query_id, imdb_id, sim FROM scores")

# Reference SQL of the retrieve_candidates job.
RETRIEVE_CANDIDATES_SQL = _with(CANDIDATES, """SELECT query_id, query_text, imdb_id, title, sim_embedding,
  imdb_rating, imdb_votes_log, year, genres FROM cands""")

# Reference SQL of the relevance_labels job.
RELEVANCE_LABELS_SQL = _with(LTR, "SELECT query_id, imdb_id, rel_score, label FROM ltr")

# Reference SQL of the build_ltr_dataset job.
BUILD_LTR_DATASET_SQL = _with(LTR, "SELECT * FROM ltr")

# Reference SQL of the candidate_coverage job.
CANDIDATE_COVERAGE_SQL = _with(LTR, """SELECT v.imdb_id, count(l.imdb_id) AS n_queries,
  avg(l.label) AS avg_label, max(l.sim_embedding) AS max_sim
FROM vt v JOIN enriched e ON v.imdb_id = e.imdb_id LEFT JOIN ltr l ON l.imdb_id = v.imdb_id
GROUP BY v.imdb_id""")

# Reference SQL of the ranker_feature_table job.
RANKER_FEATURE_TABLE_SQL = _with(LTR, """SELECT query_id, imdb_id, label, sim_embedding, imdb_rating,
  imdb_votes_log FROM ltr""")

# Reference SQL of the group_sizes job.
GROUP_SIZES_SQL = _with(LTR, "SELECT query_id, count(*) AS n_rows FROM ltr GROUP BY query_id")

# Reference SQL of the split_by_query job.
SPLIT_BY_QUERY_SQL = _with(SPLIT, "SELECT * FROM split")

# Reference SQL of the ndcg_at_k job.
NDCG_AT_K_SQL = _with(LTR + "," + _ndcg("ltr", 10, "nd"), """SELECT query_id, dcg, ideal_dcg,
  CASE WHEN ideal_dcg > 0 THEN dcg / ideal_dcg ELSE 0 END AS ndcg FROM nd""")

# Reference SQL of the ranking_report job.
RANKING_REPORT_SQL = _with(_REPORT, _REPORT_SELECT)

# Reference SQL of the promote_champion job.
PROMOTE_CHAMPION_SQL = """WITH
latest AS (SELECT model_name, arg_max(version, version) AS latest_version, arg_max(nDCG5, version) AS latest_metric
           FROM model_versions GROUP BY model_name),
champ AS (SELECT model_name, max(version) AS champion_version FROM model_aliases
          WHERE alias = 'champion' GROUP BY model_name),
j AS (SELECT l.*, c.champion_version,
             (SELECT any_value(nDCG5) FROM model_versions v
              WHERE v.model_name = l.model_name AND v.version = c.champion_version) AS champion_metric
      FROM latest l LEFT JOIN champ c ON l.model_name = c.model_name)
SELECT model_name, latest_version, latest_metric, champion_version, champion_metric,
       coalesce(champion_version IS NULL OR latest_metric >= champion_metric, false) AS promoted,
       CASE WHEN coalesce(champion_version IS NULL OR latest_metric >= champion_metric, false)
            THEN latest_version ELSE champion_version END AS new_champion
FROM j"""

# Reference SQL of the search_query_volume job.
SEARCH_QUERY_VOLUME_SQL = """WITH
req AS (SELECT request_id, min(received_at) AS first_at, arg_min(query_text, attempt) AS qt
        FROM search_responses GROUP BY request_id),
norm AS (SELECT request_id, CAST(timezone('UTC', first_at) AS DATE) AS day,
                lower(trim(regexp_replace(qt, '\\s+', ' ', 'g'))) AS text FROM req)
SELECT day, text, count(*) AS n_requests FROM norm WHERE text <> '' GROUP BY day, text"""

# Reference SQL of the top_search_texts job.
TOP_SEARCH_TEXTS_SQL = """WITH
req AS (SELECT request_id, arg_min(query_text, attempt) AS qt FROM search_responses GROUP BY request_id),
norm AS (SELECT lower(trim(regexp_replace(qt, '\\s+', ' ', 'g'))) AS text FROM req),
counts AS (SELECT text, count(*) AS n_requests FROM norm WHERE text <> '' GROUP BY text)
SELECT CAST(row_number() OVER (ORDER BY n_requests DESC, text) AS INTEGER) AS text_rank, text, n_requests,
       n_requests / (SELECT sum(n_requests) FROM counts) AS share
FROM counts ORDER BY n_requests DESC, text LIMIT 20"""

# Reference SQL of the stream_enrich_catalog job.
STREAM_ENRICH_CATALOG_SQL = _with(ENRICHED, "SELECT * FROM enriched")

# Reference SQL of the upsert_vectors job.
UPSERT_VECTORS_SQL = _with(VECTORS + "," + UPSERTED, "SELECT imdb_id, title, embedding FROM upserted")

# Reference SQL of the stream_vector_upserts job.
STREAM_VECTOR_UPSERTS_SQL = _with(VECTORS + "," + UPSERTED, "SELECT imdb_id, title, embedding FROM upserted")

# Reference SQL of the stream_search_volume_hourly job.
STREAM_SEARCH_VOLUME_HOURLY_SQL = HOURLY_VOLUME


# Reference SQL of the search_volume_hourly job.
SEARCH_VOLUME_HOURLY_SQL = HOURLY_VOLUME

# Reference SQL of the vector_update_rejects job.
VECTOR_UPDATE_REJECTS_SQL = """SELECT imdb_id, title, updated_at, len(embedding) AS n_values
FROM vector_updates
WHERE NOT coalesce(len(embedding) = 384
                   AND list_bool_and(list_transform(embedding, lambda x: NOT isnan(x) AND NOT isinf(x))), false)"""

# Typed search texts scored against catalog movies with a vector; needs the
# catalog, vt and the unit-vector CTEs before it.
SEARCH_RANKED = f"""
texts AS (
  SELECT DISTINCT trim(query_text, {_WS} || chr(12) || chr(11)) AS text FROM search_responses
  WHERE trim(query_text, {_WS} || chr(12) || chr(11)) <> ''),
sem AS (
  SELECT t.text, m.imdb_id, list_dot_product(qu.u, m.u) AS sim
  FROM texts t JOIN qv_unit qu ON t.text = qu.text CROSS JOIN vt_unit m
  WHERE m.imdb_id IN (SELECT imdb_id FROM catalog)),
sem_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY text ORDER BY sim DESC, imdb_id) AS rn FROM sem)"""

# Reference SQL of the semantic_search job.
SEMANTIC_SEARCH_SQL = _with(CATALOG + "," + VECTORS + "," + UNIT + "," + SEARCH_RANKED, """SELECT
  r.text, CAST(r.rn AS INTEGER) AS result_rank, r.imdb_id, c.title, r.sim AS sim_embedding,
  c.imdb_rating, c.imdb_votes, c.year
FROM sem_ranked r JOIN catalog c ON r.imdb_id = c.imdb_id WHERE r.rn <= 10""")

# Reference SQL of the lookup_features job.
LOOKUP_FEATURES_SQL = _with(LTR + "," + SEARCH_RANKED, """SELECT
  query_id, imdb_id, sim_embedding, imdb_rating, imdb_votes_log, label
FROM ltr WHERE imdb_id IN (SELECT imdb_id FROM sem_ranked WHERE rn <= 10)""")

# Each job's reference SQL, by job name.
JOB_SQL: dict[str, str] = {
    "build_catalog": BUILD_CATALOG_SQL,
    "pending_fetch_ids": PENDING_FETCH_IDS_SQL,
    "fetch_progress": FETCH_PROGRESS_SQL,
    "reconcile_checkpoint": RECONCILE_CHECKPOINT_SQL,
    "invalid_fetch_records": INVALID_FETCH_RECORDS_SQL,
    "latest_fetch_records": LATEST_FETCH_RECORDS_SQL,
    "extract_metadata": EXTRACT_METADATA_SQL,
    "enrich_catalog": ENRICH_CATALOG_SQL,
    "metadata_completeness": METADATA_COMPLETENESS_SQL,
    "fetch_error_report": FETCH_ERROR_REPORT_SQL,
    "fetch_activity_daily": FETCH_ACTIVITY_DAILY_SQL,
    "catalog_by_decade": CATALOG_BY_DECADE_SQL,
    "genre_decade_counts": GENRE_DECADE_COUNTS_SQL,
    "movie_features": MOVIE_FEATURES_SQL,
    "explode_genres": EXPLODE_GENRES_SQL,
    "genre_counts": GENRE_COUNTS_SQL,
    "top_genres": TOP_GENRES_SQL,
    "year_range": YEAR_RANGE_SQL,
    "distinct_decades": DISTINCT_DECADES_SQL,
    "genre_slots": GENRE_SLOTS_SQL,
    "synthetic_queries": SYNTHETIC_QUERIES_SQL,
    "build_vector_table": BUILD_VECTOR_TABLE_SQL,
    "normalize_vectors": NORMALIZE_VECTORS_SQL,
    "check_embeddings": CHECK_EMBEDDINGS_SQL,
    "cosine_scores": COSINE_SCORES_SQL,
    "retrieve_candidates": RETRIEVE_CANDIDATES_SQL,
    "relevance_labels": RELEVANCE_LABELS_SQL,
    "build_ltr_dataset": BUILD_LTR_DATASET_SQL,
    "candidate_coverage": CANDIDATE_COVERAGE_SQL,
    "ranker_feature_table": RANKER_FEATURE_TABLE_SQL,
    "group_sizes": GROUP_SIZES_SQL,
    "split_by_query": SPLIT_BY_QUERY_SQL,
    "ndcg_at_k": NDCG_AT_K_SQL,
    "ranking_report": RANKING_REPORT_SQL,
    "promote_champion": PROMOTE_CHAMPION_SQL,
    "search_query_volume": SEARCH_QUERY_VOLUME_SQL,
    "top_search_texts": TOP_SEARCH_TEXTS_SQL,
    "search_volume_hourly": SEARCH_VOLUME_HOURLY_SQL,
}

WITH texts AS (
  SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), placed AS (
  SELECT doc_id, len(words) AS size, unnest(range(len(words))) AS place, unnest(words) AS word
  FROM texts
), passages AS (
  SELECT doc_id, place, string_agg(word, ' ') OVER (
    PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING) AS passage
  FROM placed QUALIFY place + 50 <= size
), repeated AS (
  SELECT doc_id, place FROM passages QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage)
), removed AS (
  SELECT DISTINCT doc_id, place + step AS place FROM repeated, range(50) AS steps(step)
), rest AS (
  SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept
  FROM placed ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
  sha256(coalesce(kept, '')) AS kept_sha256
FROM texts LEFT JOIN rest USING (doc_id)

WITH texts AS (
  SELECT doc_id, coalesce(source, '') AS host, coalesce(text, '') AS body,
    regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
    [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
  FROM documents
), triples AS (
  SELECT doc_id, unnest(range(1, len(words) - 1)) AS start,
    unnest([array_to_string(words[i:i + 2], ' ') FOR i IN range(1, len(words) - 1)]) AS triple
  FROM texts
), repeated AS (
  SELECT doc_id, start FROM triples QUALIFY count(*) OVER (PARTITION BY doc_id, triple) > 1
), covered AS (
  SELECT doc_id, count(DISTINCT start + step) AS n FROM repeated, range(3) AS steps(step) GROUP BY ALL
), checked AS (
  SELECT doc_id, host, len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
    concat_ws(',',
      if(n_words < 50, 'too_short', NULL),
      if(100 * n_repeat_words > 50 * n_words, 'repetitive', NULL),
      if(n_symbols > 0.1::DOUBLE * n_words, 'symbols', NULL),
      if(n_dup_lines > 0.3::DOUBLE * len(lines), 'duplicate_lines', NULL),
      if(word_chars NOT BETWEEN 3 * n_words AND 10 * n_words, 'word_length', NULL)) AS failed_rules
  FROM texts LEFT JOIN covered USING (doc_id)
), hosts AS (
  SELECT host, count(*) AS n, count(*) FILTER (failed_rules <> '') AS failures FROM checked GROUP BY ALL
), centred AS (
  SELECT *, avg(failures / n) OVER () AS m FROM hosts
), prior AS (
  SELECT sum(pow(failures / n - m, 2) - m * (1 - m) / n) AS excess,
    sum(m * (1 - m) * (1 - 1 / n)) AS most,
    if(excess > 0 AND most > 0, least(greatest(most / excess - 1, 2), 1000), 1000) AS strength
  FROM centred
), verdicts AS (
  SELECT host, round((failures + m * strength) / (n + strength), 9) AS rate FROM centred, prior
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
  NOT base_failed AND rate <= 0.5 AS kept, failed_rules, host, rate AS host_failure_rate,
  rate > 0.5 AS host_blocked
FROM checked JOIN verdicts USING (host)

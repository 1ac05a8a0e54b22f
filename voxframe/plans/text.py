"""Transcript text jobs: watch-list spotting, word statistics, redaction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import text as T
from ..sources.tables import read_table
from .replies import REPLY_KINDS_CTE


def _r(spark, folder):
    return read_table(spark, folder, "stt_replies")


def _t(spark, folder):
    return read_table(spark, folder, "watch_terms")


def spot_keywords(spark: SparkSession, folder: str, threshold: float = 0.3) -> DataFrame:
    """Watch-list phrases found in final transcripts, scored by the weakest word."""
    return T.spot_keywords(_r(spark, folder), _t(spark, folder), threshold)


def keyword_daily_trend(spark: SparkSession, folder: str, threshold: float = 0.3) -> DataFrame:
    """Daily hits and conversations per watch-list phrase."""
    return T.keyword_daily_trend(_r(spark, folder), _t(spark, folder), threshold)


def word_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Exact frequency and rank of every case-folded final word."""
    return T.word_frequency(_r(spark, folder))


def approx_top_words(spark: SparkSession, folder: str, k: int = 50) -> DataFrame:
    """The k most frequent case-folded final words."""
    return T.approx_top_words(_r(spark, folder), k)


def approx_confidence_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quartiles of final word confidence per day."""
    return T.approx_confidence_quantiles(_r(spark, folder))


def mask_transcripts(spark: SparkSession, folder: str) -> DataFrame:
    """Utterance text with digit runs and profane words masked."""
    return T.mask_transcripts(_r(spark, folder), _t(spark, folder))


# Reference SQL (DuckDB dialect) over the raw ``stt_replies`` and
# ``watch_terms`` tables, stating what the text jobs above return.  Words are
# compared after lower-casing and NFC normalization.  Tests compare each job
# with its statement.

#: Final words of every result reply, one row each, folded, with the reply time.
FINAL_WORDS_CTE = REPLY_KINDS_CTE + """,
fw AS (
    SELECT conversation_id, seq, ts,
        json_extract(a0, '$.timestamps[*]') AS tl,
        json_extract(a0, '$.word_confidence[*]') AS cl
    FROM res WHERE json_extract_string(r0, '$.final') = 'true'
),
words AS (
    SELECT conversation_id, seq, ts, i AS word_no,
        lower(nfc_normalize(json_extract_string(tl[i + 1], '$[0]'))) AS word,
        CAST(json_extract_string(cl[i + 1], '$[1]') AS DOUBLE) AS c,
        CAST(json_extract_string(tl[i + 1], '$[1]') AS DOUBLE) AS start_s,
        CAST(json_extract_string(tl[i + 1], '$[2]') AS DOUBLE) AS end_s
    FROM fw, unnest(range(len(tl))) AS x(i)
),
phrases AS (
    SELECT term_id, phrase,
        list_filter(string_split_regex(lower(nfc_normalize(trim(phrase))), '\\s+'), lambda t: t <> '') AS toks
    FROM watch_terms WHERE list_name = 'keyword'
),
hits AS (
    SELECT w.conversation_id, w.seq, w.ts, p.term_id, p.phrase, CAST(w.word_no AS INTEGER) AS start_word_no,
        w.start_s, last.end_s,
        (SELECT CASE WHEN count(*) = count(x.c) THEN min(x.c) END FROM words x
         WHERE x.conversation_id = w.conversation_id AND x.seq = w.seq
           AND x.word_no BETWEEN w.word_no AND w.word_no + len(p.toks) - 1) AS score
    FROM words w JOIN phrases p ON len(p.toks) > 0 AND w.word = p.toks[1]
    JOIN words last ON last.conversation_id = w.conversation_id AND last.seq = w.seq
        AND last.word_no = w.word_no + len(p.toks) - 1
    WHERE (SELECT list(x.word ORDER BY x.word_no) FROM words x
           WHERE x.conversation_id = w.conversation_id AND x.seq = w.seq
             AND x.word_no BETWEEN w.word_no AND w.word_no + len(p.toks) - 1) = p.toks
),
kept AS (SELECT * FROM hits WHERE score IS NOT NULL AND score >= 0.3)
"""

WORD_FREQUENCY_SQL = FINAL_WORDS_CTE + """
SELECT word, count(*) AS occurrences, count(DISTINCT conversation_id) AS conversations,
    row_number() OVER (ORDER BY count(*) DESC, word) AS rank
FROM words GROUP BY word
"""

SPOT_KEYWORDS_SQL = FINAL_WORDS_CTE + """
SELECT conversation_id, seq, term_id, start_word_no, start_s, end_s, score FROM kept
"""

KEYWORD_DAILY_TREND_SQL = FINAL_WORDS_CTE + """
SELECT term_id, any_value(phrase) AS phrase, CAST(ts AS DATE) AS day, count(*) AS hits,
    count(DISTINCT conversation_id) AS conversations
FROM kept GROUP BY term_id, CAST(ts AS DATE)
"""

"""Chat rooms: moderation, sentiment, history, typing analytics and packets.

``chat_events`` holds messages, drafts (typing edits) and channel messages;
``chat_scores`` holds sentiment model output that joins back on
``(room, timestamp, name)``.  Timestamps are epoch nanoseconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.scores import signed_sentiment
from eventide.functions.text import censor_words, title_case, typing_summary
from eventide.functions.times import NS_PER_HOUR, floor_ns, ns_to_timestamp
from eventide.operators import sessions as sess
from eventide.operators.inference import fit_text_model, positive_probability
from eventide.operators.ordered import running, time_chunk
from eventide.operators.records import pack_packets, unpack_packets
from eventide.sources.files import parse_word_list, read_words
from eventide.sources.tables import read_table

MESSAGE_TOPICS = ["messages", "twitch-messages"]
MATCH_KEY = ["room", "timestamp", "name"]
BUCKET_NS = 7_791_291_230
LOOKBACK_NS = 300_000_000_000
BATCH_NS = 200_000_000
#: 2026-03-07 00:00 UTC.
HELD_OUT_FROM_NS = 1_772_841_600_000_000_000
PACKET_COLUMNS = ["name", "role", "message", "draft_id", "profilePic", "profilePicColor"]
EVENT_COLUMNS = ["topic", "timestamp", "room", "role", "name", "profilePic", "profilePicColor", "draft_id", "message"]


def chat_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chat messages, drafts and channel messages of all rooms."""
    return read_table(spark, data_dir, "chat_events")


def chat_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentiment model output for messages and drafts."""
    return read_table(spark, data_dir, "chat_scores")


def messages_of(events: DataFrame, topics=MESSAGE_TOPICS) -> DataFrame:
    return events.where(F.col("topic").isin(*topics))


# -- moderation ---------------------------------------------------------------

def word_list_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """The banned words of the Latin-1 word list, numbered in list order."""
    return parse_word_list(read_table(spark, data_dir, "word_list"))


def censor_messages(events: DataFrame, words: list[str]) -> DataFrame:
    """The same rows with each banned word in ``message`` masked by asterisks."""
    return events.withColumn("message", censor_words(F.col("message"), words))


def chat_moderation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chat messages with banned words masked, as published to the sanitized topic."""
    words = read_words(read_table(spark, data_dir, "word_list"))
    msgs = messages_of(chat_events(spark, data_dir), ["messages"])
    return censor_messages(msgs, words).select(*EVENT_COLUMNS)


def moderation_stats(events: DataFrame, words: list[str]) -> DataFrame:
    """Per room and UTC day: messages, messages with a masked word, and masked words.

    A masked word is a run of asterisks that censoring added (runs already
    in the text are not counted).
    """
    msgs = messages_of(events, ["messages"])
    censored = censor_words(F.col("message"), words)
    runs = F.regexp_count(F.coalesce(censored, F.lit("")), F.lit(r"\*+")) - \
        F.regexp_count(F.coalesce(F.col("message"), F.lit("")), F.lit(r"\*+"))
    t = msgs.select("room", F.to_date(ns_to_timestamp(F.col("timestamp"))).alias("day"),
                    (censored != F.col("message")).alias("_hit"), runs.alias("_runs"))
    return t.groupBy("room", "day").agg(F.count(F.lit(1)).alias("messages"),
                                        F.count_if(F.col("_hit")).alias("censored_messages"),
                                        F.sum("_runs").cast("long").alias("masked_words"))


def chat_room_moderation_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per room and day: messages, censored messages and masked words."""
    words = read_words(read_table(spark, data_dir, "word_list"))
    return moderation_stats(chat_events(spark, data_dir), words)


# -- sentiment ----------------------------------------------------------------

def with_signed(scores: DataFrame) -> DataFrame:
    return scores.withColumn("sentiment", signed_sentiment(F.col("label"), F.col("score")))


def signed_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sentiment score as one signed value (negative for a NEGATIVE label)."""
    return with_signed(chat_scores(spark, data_dir)).select(
        "topic", "room", "timestamp", "name", "label", "score", "sentiment")


def best_score_per_key(scores: DataFrame, topic: str = "sentiment") -> DataFrame:
    """One score per (room, timestamp, name): the greatest score, POSITIVE first on ties."""
    return greatest_score(scores.where(F.col("topic") == F.lit(topic)))


def greatest_score(scores: DataFrame) -> DataFrame:
    """The greatest score of each (room, timestamp, name), POSITIVE first on ties."""
    best = scores.groupBy(*MATCH_KEY).agg(
        F.max_by(F.struct("label", "score"),
                 F.struct("score", (F.col("label") == F.lit("POSITIVE")).alias("p"))).alias("_b"))
    return best.select(*MATCH_KEY, F.col("_b.label").alias("label"), F.col("_b.score").alias("score"))


def attach_sentiment(messages: DataFrame, scores: DataFrame) -> DataFrame:
    """Each message row with its matched label, score and signed sentiment (null if none).

    Scores are reduced to one per key before the left join, so the join
    never multiplies message rows and arrival order does not matter.
    """
    best = with_signed(best_score_per_key(scores))
    return messages.join(best, on=MATCH_KEY, how="left")


def message_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every chat message with the sentiment score produced for it, if any."""
    msgs = messages_of(chat_events(spark, data_dir))
    return attach_sentiment(msgs, chat_scores(spark, data_dir)).select(
        "room", "timestamp", "name", "message", "label", "score", "sentiment")


def history(messages: DataFrame, scores: DataFrame) -> DataFrame:
    """One entry per (room, timestamp, name): greatest text, smallest profile, signed score or 0."""
    entries = messages.groupBy(*MATCH_KEY).agg(
        F.max("message").alias("message"), F.min("profilePic").alias("profilePic"),
        F.min("profilePicColor").alias("profilePicColor"))
    best = with_signed(best_score_per_key(scores)).select(*MATCH_KEY, "sentiment")
    out = entries.join(best, on=MATCH_KEY, how="left")
    return out.select(*MATCH_KEY, "message", "profilePic", "profilePicColor",
                      F.coalesce("sentiment", F.lit(0.0)).alias("sentiment"),
                      F.col("sentiment").isNotNull().alias("_scored"))


def chat_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """A room's message history: one entry per timestamp and sender, sentiment attached (0 if none)."""
    return history(messages_of(chat_events(spark, data_dir)), chat_scores(spark, data_dir)).drop("_scored")


def running_sentiment(history_rows: DataFrame, chunk_ns: int = NS_PER_HOUR) -> DataFrame:
    """Per room, in (timestamp, name) order, the mean of signed sentiment so far, this row included."""
    scored = history_rows.where(F.col("_scored")).select(*MATCH_KEY, "sentiment")
    out = running(scored, ["room"], ["timestamp", "name"], time_chunk("timestamp", chunk_ns),
                  {"_s": ("sum", "sentiment"), "_c": ("count", "sentiment")})
    return out.select(*MATCH_KEY, "sentiment", (F.col("_s") / F.col("_c")).alias("average_sentiment"))


def room_running_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every scored message with its room's running mean of signed sentiment."""
    h = history(messages_of(chat_events(spark, data_dir)), chat_scores(spark, data_dir))
    return running_sentiment(h)


def room_sentiment_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean running sentiment per room and fixed bucket over the last five minutes."""
    h = history(messages_of(chat_events(spark, data_dir)), chat_scores(spark, data_dir))
    rs = running_sentiment(h)
    as_of = h.where("_scored").select(F.max("timestamp")).scalar()
    recent = rs.where((F.col("timestamp") >= as_of - F.lit(LOOKBACK_NS)) & (F.col("timestamp") <= as_of))
    return (recent.groupBy("room", floor_ns(F.col("timestamp"), BUCKET_NS).alias("bucket_start"))
            .agg(F.avg("average_sentiment").alias("mean_sentiment")))


def room_bucket_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first message of each room in each fixed-width time bucket."""
    msgs = messages_of(chat_events(spark, data_dir), ["messages"])
    first = (msgs.groupBy("room", floor_ns(F.col("timestamp"), BUCKET_NS).alias("bucket_start"))
             .agg(F.min(F.struct("timestamp", "name", "message")).alias("_f")))
    return first.select("room", "bucket_start", "_f.timestamp", "_f.name", "_f.message")


def ordered_history(messages: DataFrame, chunk_ns: int = NS_PER_HOUR) -> DataFrame:
    """Number each room's messages from 0 by (timestamp, name, message); copies numbered in turn."""
    m = messages.select("room", "timestamp", "name", "message")
    out = running(m, ["room"], ["timestamp", "name", "message"], time_chunk("timestamp", chunk_ns),
                  {"_n": ("count", F.lit(1))})
    return out.select("room", (F.col("_n") - 1).alias("position"), "timestamp", "name", "message")


def room_ordered_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each room's messages numbered from 0 in time order."""
    return ordered_history(messages_of(chat_events(spark, data_dir)))


def select_recent(events: DataFrame, rooms: F.Column, as_of: F.Column, lookback_ns: int = LOOKBACK_NS) -> DataFrame:
    """Rows of the chosen rooms with ``as_of - lookback <= timestamp <= as_of``."""
    return events.where(rooms & (F.col("timestamp") >= as_of - F.lit(lookback_ns))
                        & (F.col("timestamp") <= as_of))


def room_recent_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages of the busiest room (most rows, ties by name) in the five minutes before its last row."""
    ev = chat_events(spark, data_dir)
    busiest = (ev.groupBy("room").agg(F.count(F.lit(1)).alias("n"), F.max("timestamp").alias("last"))
               .orderBy(F.desc("n"), F.asc("room")).limit(1))
    room = busiest.select("room").scalar()
    as_of = busiest.select("last").scalar()
    out = select_recent(ev, F.col("room") == room, as_of)
    return out.select("topic", "timestamp", "room", "name", "message")


def channel_scored_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All messages of ordinary rooms, only scored ones in channel rooms."""
    ev = chat_events(spark, data_dir)
    msgs = messages_of(ev)
    channels = (msgs.groupBy("room")
                .agg(F.max(F.col("topic") == F.lit("twitch-messages")).alias("_channel")))
    keys = (chat_scores(spark, data_dir).where(F.col("topic") == F.lit("sentiment"))
            .select(*MATCH_KEY).distinct().withColumn("has_sentiment", F.lit(True)))
    out = msgs.join(channels, "room").join(keys, MATCH_KEY, "left")
    out = out.withColumn("has_sentiment", F.coalesce("has_sentiment", F.lit(False)))
    return (out.where(~F.col("_channel") | F.col("has_sentiment"))
            .select("room", "timestamp", "name", "message", "has_sentiment"))


def room_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw, sanitized and scored topics merged into one timeline, duplicates kept."""
    ev = chat_events(spark, data_dir)
    cols = ["topic", "room", "timestamp", "name", "message"]
    raw = ev.select(*cols)
    sanitized = chat_moderation_job(spark, data_dir).select(
        F.lit("messages-sanitized").alias("topic"), "room", "timestamp", "name", "message")
    scores = chat_scores(spark, data_dir).select("topic", "room", "timestamp", "name", "label", "score")
    return (raw.unionByName(sanitized).unionByName(scores, allowMissingColumns=True)
            .select(*cols, "label", "score"))


def room_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per room and day: messages, senders, drafts, scored messages and mean sentiment."""
    ev = chat_events(spark, data_dir)
    best = with_signed(best_score_per_key(chat_scores(spark, data_dir))).select(*MATCH_KEY, "sentiment")
    is_msg = F.col("topic").isin(*MESSAGE_TOPICS)
    joined = ev.join(best, MATCH_KEY, "left")
    msg_sent = F.when(is_msg, F.col("sentiment"))
    return (joined.groupBy("room", F.to_date(ns_to_timestamp(F.col("timestamp"))).alias("day"))
            .agg(F.count_if(is_msg).alias("messages"),
                 F.count_distinct(F.when(is_msg, F.col("name"))).alias("senders"),
                 F.count_if(F.col("topic") == F.lit("drafts")).alias("drafts"),
                 F.count(msg_sent).alias("scored"),
                 F.avg(msg_sent).alias("mean_sentiment")))


def time_batches(messages: DataFrame, width_ns: int = BATCH_NS) -> DataFrame:
    """Row count, first and last time of each room's tumbling windows, aligned to the epoch."""
    return (messages.groupBy("room", floor_ns(F.col("timestamp"), width_ns).alias("batch_start"))
            .agg(F.count(F.lit(1)).alias("rows"), F.min("timestamp").alias("first_ts"),
                 F.max("timestamp").alias("last_ts")))


def chat_time_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each room's messages grouped into 200 ms release batches."""
    return time_batches(messages_of(chat_events(spark, data_dir), ["messages"]))


def packets(events: DataFrame) -> DataFrame:
    """Parameter packets per topic, room and second: sorted timestamps and aligned string arrays."""
    ev = events.withColumn("bucket_start", floor_ns(F.col("timestamp"), 1_000_000_000))
    return pack_packets(ev, ["topic", "room", "bucket_start"], "timestamp", ["name", "message"], PACKET_COLUMNS)


def chat_packet_pack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chat rows packed as parameter packets of parallel arrays per topic, room and second."""
    return packets(chat_events(spark, data_dir))


def chat_packet_unpack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parameter packets unpacked back into one chat row per timestamp entry."""
    rows = unpack_packets(packets(chat_events(spark, data_dir)), ["topic", "room"], "timestamp", PACKET_COLUMNS)
    return rows.select(*EVENT_COLUMNS)


def score_texts(events: DataFrame, scores: DataFrame, model=None) -> DataFrame:
    """Sentiment label and confidence for the uncensored text of every message and draft.

    Rows are reduced to one per (topic, room, timestamp, name) first.
    Without a model, one is fitted on the texts whose key has a model score
    ('sentiment' for messages, 'drafts-sentiment' for drafts).  ``score``
    is the confidence of the returned label, in [0.5, 1].
    """
    texts = (events.where(F.col("message").isNotNull() & (F.col("message") != ""))
             .groupBy("topic", *MATCH_KEY).agg(F.max("message").alias("message")))
    if model is None:
        score_topic = F.when(F.col("topic") == F.lit("drafts"), F.lit("drafts-sentiment")).otherwise(F.lit("sentiment"))
        labels = (scores.select(F.col("topic").alias("score_topic"), *MATCH_KEY,
                                (F.col("label") == F.lit("POSITIVE")).cast("int").alias("_y"))
                  .groupBy("score_topic", *MATCH_KEY).agg(F.max("_y").alias("_y")))
        train = texts.withColumn("score_topic", score_topic).join(labels, ["score_topic", *MATCH_KEY])
        model = fit_text_model(train, F.col("message"), F.col("_y"))
    p = positive_probability(model, texts, F.col("message"))
    pos = F.col("p_positive") > F.lit(0.5)
    return p.select("topic", *MATCH_KEY,
                    F.when(pos, F.lit("POSITIVE")).otherwise(F.lit("NEGATIVE")).alias("label"),
                    F.greatest(F.col("p_positive"), F.lit(1.0) - F.col("p_positive")).alias("score"))


def score_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """A sentiment label and confidence for the uncensored text of every message and draft."""
    return score_texts(chat_events(spark, data_dir), chat_scores(spark, data_dir))


def holdout_report(events: DataFrame, scores: DataFrame, since_ns: int = HELD_OUT_FROM_NS) -> DataFrame:
    """How often a scorer fitted on the texts before a time gives later texts the label that they have.

    A text's label is that of its greatest score; of equal ones a positive label counts.
    """
    kind = F.when(F.col("topic") == "drafts", "drafts-sentiment").otherwise("sentiment")
    texts = (events.where(F.col("message") != "").groupBy("topic", *MATCH_KEY).agg(F.max("message").alias("message"))
             .withColumn("score_topic", kind))
    labels = (scores.where(~F.isnan("score")).groupBy(F.col("topic").alias("score_topic"), *MATCH_KEY)
              .agg(F.max(F.struct("score", (F.col("label") == "POSITIVE").alias("positive")))["positive"].alias("positive")))
    known = texts.join(labels, ["score_topic", *MATCH_KEY])
    model = fit_text_model(known.where(F.col("timestamp") < since_ns), F.col("message"), F.col("positive").cast("int"))
    judged = positive_probability(model, known.where(F.col("timestamp") >= since_ns), F.col("message"))
    label = F.when(F.col("positive"), "POSITIVE").otherwise("NEGATIVE").alias("label")
    return judged.groupBy("topic", label).agg(
        F.count(F.lit(1)).alias("texts"), F.count_if((F.col("p_positive") > 0.5) == F.col("positive")).alias("correct"))


def sentiment_holdout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic and label, how many held-out chat texts the sentiment scorer gets right."""
    return holdout_report(chat_events(spark, data_dir), chat_scores(spark, data_dir))


# -- typing -------------------------------------------------------------------

def drafts_and_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The draft and message rows that typing analytics work on."""
    return messages_of(chat_events(spark, data_dir), ["drafts", "messages"])


def typing_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's typing sessions, opened and extended by drafts and ended by sending."""
    return sess.typing_sessions(drafts_and_messages(spark, data_dir))


def session_sentiment(sessions: DataFrame, scores: DataFrame) -> DataFrame:
    """Per session, the signed non-zero draft score with the greatest timestamp (ties: greater value)."""
    ds = with_signed(scores.where(F.col("topic") == F.lit("drafts-sentiment")))
    ds = ds.where(F.col("sentiment") != 0).select("room", "name", "timestamp", "sentiment")
    located = sess.sessions_as_of(sessions, ds).where(F.col("session_start").isNotNull())
    return (located.groupBy("room", "name", "session_start")
            .agg(F.max_by("sentiment", F.struct("timestamp", "sentiment")).alias("sentiment")))


def typing_user_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each typing session's latest non-zero draft sentiment."""
    return session_sentiment(typing_sessions(spark, data_dir), chat_scores(spark, data_dir))


def _sessions_with_mood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typing sessions with their draft sentiment (null when unscored)."""
    s = typing_sessions(spark, data_dir)
    mood = session_sentiment(s, chat_scores(spark, data_dir))
    return s.join(mood, ["room", "name", "session_start"], "left")


def mood_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per room, typing sessions counted as happy, neutral and unhappy."""
    s = _sessions_with_mood(spark, data_dir)
    v = F.col("sentiment")
    return s.groupBy("room").agg(
        F.count_if(v > 0.5).alias("happy"),
        F.count_if((v > -0.5) & (v < 0.5)).alias("neutral"),
        F.count_if(v < -0.5).alias("unhappy"),
        F.count(F.lit(1)).alias("sessions"))


def draft_mood_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per room, the mean draft sentiment over typing sessions, unscored counting as 0."""
    s = _sessions_with_mood(spark, data_dir)
    return s.groupBy("room").agg(F.count(F.lit(1)).alias("sessions"),
                                 F.avg(F.coalesce("sentiment", F.lit(0.0))).alias("mean_mood"))


def distinct_typers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per room, the distinct users who drafted with positive and with negative sentiment."""
    drafts = messages_of(chat_events(spark, data_dir), ["drafts"])
    keys = drafts.select(*MATCH_KEY).distinct()
    ds = with_signed(chat_scores(spark, data_dir).where(F.col("topic") == F.lit("drafts-sentiment")))
    matched = ds.join(keys, MATCH_KEY, "left_semi")
    per_room = matched.groupBy("room").agg(
        F.count_distinct(F.when(F.col("sentiment") > 0, F.col("name"))).alias("happy_typers"),
        F.count_distinct(F.when(F.col("sentiment") < 0, F.col("name"))).alias("unhappy_typers"))
    rooms = drafts.select("room").distinct()
    out = rooms.join(per_room, "room", "left")
    return out.select("room", F.coalesce("happy_typers", F.lit(0)).alias("happy_typers"),
                      F.coalesce("unhappy_typers", F.lit(0)).alias("unhappy_typers"))


def room_typing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who is typing in each room at its latest draft."""
    ev = drafts_and_messages(spark, data_dir)
    s = sess.typing_sessions(ev)
    as_of = (ev.where(F.col("topic") == F.lit("drafts")).groupBy("room")
             .agg(F.max("timestamp").alias("as_of")))
    typing = s.join(as_of, "room").where((F.col("session_start") <= F.col("as_of"))
                                         & (F.col("as_of") < F.col("session_end")))
    typing = typing.withColumn("_n", title_case(F.col("name")))
    per_room = typing.groupBy("room", "as_of").agg(
        F.count(F.lit(1)).alias("typing"), F.min("_n").alias("_a"), F.max("_n").alias("_b"))
    return per_room.select("room", "as_of", "typing",
                           typing_summary(F.col("typing"), F.col("_a"), F.col("_b")).alias("summary"))


def draft_debounce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settled draft edits: none within 300 ms after, and not the echo of a just-sent message."""
    return sess.settled_drafts(drafts_and_messages(spark, data_dir))


def draft_edit_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each draft's edit group, which rises after every message and every cleared draft."""
    return sess.edit_groups(drafts_and_messages(spark, data_dir))



# Reference SQL (DuckDB) over views named after the tables.

SIGNED_SCORES_SQL = """
SELECT topic, room, timestamp, name, label, score, CASE WHEN label = 'POSITIVE' THEN score ELSE -score END AS sentiment
FROM chat_scores
"""

_BEST_SQL = """
best AS (SELECT room, timestamp, name, label, score, CASE WHEN label = 'POSITIVE' THEN score ELSE -score END AS sentiment
         FROM (SELECT DISTINCT * FROM chat_scores WHERE topic = 'sentiment')
         QUALIFY row_number() OVER (PARTITION BY room, timestamp, name
                                    ORDER BY score DESC NULLS LAST, (label = 'POSITIVE') DESC NULLS LAST) = 1),
msgs AS (SELECT * FROM chat_events WHERE topic IN ('messages', 'twitch-messages'))
"""

MESSAGE_SENTIMENT_SQL = "WITH " + _BEST_SQL + """
SELECT m.room, m.timestamp, m.name, m.message, b.label, b.score, b.sentiment
FROM msgs m LEFT JOIN best b USING (room, timestamp, name)
"""

_HISTORY_SQL = "WITH " + _BEST_SQL + """,
hist AS (SELECT room, timestamp, name, max(message) AS message, min(profilePic) AS profilePic,
                min(profilePicColor) AS profilePicColor FROM msgs GROUP BY room, timestamp, name),
h AS (SELECT h.*, coalesce(b.sentiment, 0.0) AS sentiment, b.sentiment IS NOT NULL AS scored
      FROM hist h LEFT JOIN best b USING (room, timestamp, name))
"""

CHAT_HISTORY_SQL = _HISTORY_SQL + """
SELECT room, timestamp, name, message, profilePic, profilePicColor, sentiment FROM h
"""

_RUNNING_SQL = _HISTORY_SQL + """,
r AS (SELECT room, timestamp, name, sentiment,
             avg(sentiment) OVER (PARTITION BY room ORDER BY timestamp, name ROWS UNBOUNDED PRECEDING)
               AS average_sentiment
      FROM h WHERE scored)
"""

RUNNING_SENTIMENT_SQL = _RUNNING_SQL + "SELECT * FROM r"

SENTIMENT_BUCKETS_SQL = _RUNNING_SQL + """
SELECT room, (timestamp - timestamp % 7791291230) AS bucket_start,
       avg(average_sentiment) AS mean_sentiment
FROM r WHERE timestamp >= (SELECT max(timestamp) FROM r) - 300000000000
         AND timestamp <= (SELECT max(timestamp) FROM r)
GROUP BY room, bucket_start
"""

BUCKET_FIRST_SQL = """
SELECT room, bucket_start, timestamp, name, message FROM (
  SELECT room, (timestamp - timestamp % 7791291230) AS bucket_start, timestamp, name, message
  FROM chat_events WHERE topic = 'messages')
QUALIFY row_number() OVER (PARTITION BY room, bucket_start
                           ORDER BY timestamp, name NULLS FIRST, message NULLS FIRST) = 1
"""

ORDERED_HISTORY_SQL = """
SELECT room, row_number() OVER (PARTITION BY room ORDER BY timestamp, name NULLS FIRST, message NULLS FIRST) - 1
         AS position, timestamp, name, message
FROM chat_events WHERE topic IN ('messages', 'twitch-messages')
"""

RECENT_MESSAGES_SQL = """
WITH b AS (SELECT room, max(timestamp) AS last FROM chat_events GROUP BY room
           ORDER BY count(*) DESC, room ASC LIMIT 1)
SELECT topic, timestamp, e.room, name, message FROM chat_events e JOIN b ON e.room = b.room
WHERE e.timestamp >= b.last - 300000000000 AND e.timestamp <= b.last
"""

CHANNEL_SCORED_SQL = """
WITH msgs AS (SELECT * FROM chat_events WHERE topic IN ('messages', 'twitch-messages')),
ch AS (SELECT room, bool_or(topic = 'twitch-messages') AS channel FROM msgs GROUP BY room),
k AS (SELECT DISTINCT room, timestamp, name FROM chat_scores WHERE topic = 'sentiment'),
j AS (SELECT m.room, m.timestamp, m.name, m.message, k.room IS NOT NULL AS has_sentiment, ch.channel
      FROM msgs m JOIN ch USING (room) LEFT JOIN k USING (room, timestamp, name))
SELECT room, timestamp, name, message, has_sentiment FROM j WHERE NOT channel OR has_sentiment
"""

DAILY_SUMMARY_SQL = "WITH " + _BEST_SQL + """,
j AS (SELECT e.*, b.sentiment, e.topic IN ('messages', 'twitch-messages') AS is_msg
      FROM chat_events e LEFT JOIN best b USING (room, timestamp, name))
SELECT room, CAST(make_timestamp(timestamp // 1000) AS DATE) AS day,
       count(*) FILTER (WHERE is_msg) AS messages,
       count(DISTINCT name) FILTER (WHERE is_msg) AS senders,
       count(*) FILTER (WHERE topic = 'drafts') AS drafts,
       count(sentiment) FILTER (WHERE is_msg) AS scored,
       avg(sentiment) FILTER (WHERE is_msg) AS mean_sentiment
FROM j GROUP BY room, day
"""

TIME_BATCHES_SQL = """
SELECT room, (timestamp - timestamp % 200000000) AS batch_start, count(*) AS rows,
       min(timestamp) AS first_ts, max(timestamp) AS last_ts
FROM chat_events WHERE topic = 'messages' GROUP BY room, batch_start
"""

PACKET_ROUND_TRIP_SQL = """
SELECT topic, timestamp, room, role, name, profilePic, profilePicColor, draft_id, message FROM chat_events
"""

_SESSIONS_SQL = """
WITH e AS (SELECT DISTINCT * FROM chat_events WHERE topic IN ('drafts', 'messages')),
o AS (SELECT *, CASE WHEN topic = 'messages' THEN 1 ELSE 0 END AS is_msg FROM e),
w AS (SELECT *, lag(timestamp) OVER win AS p_ts, lag(is_msg) OVER win AS p_msg,
                lead(timestamp) OVER win AS n_ts, lead(is_msg) OVER win AS n_msg
      FROM o WINDOW win AS (PARTITION BY room, name
                            ORDER BY timestamp, is_msg, message NULLS FIRST, draft_id NULLS FIRST)),
s AS (SELECT *, sum(CASE WHEN is_msg = 0 AND (p_ts IS NULL OR p_msg = 1 OR p_ts + 3000000000 <= timestamp)
                         THEN 1 ELSE 0 END)
                  OVER (PARTITION BY room, name ORDER BY timestamp, is_msg, message NULLS FIRST, draft_id NULLS FIRST
                        ROWS UNBOUNDED PRECEDING) AS sid
      FROM w),
sessions AS (
  SELECT room, name, min(timestamp) AS session_start,
         last(CASE WHEN n_msg = 1 AND n_ts < timestamp + 3000000000 THEN n_ts ELSE timestamp + 3000000000 END
              ORDER BY timestamp, message NULLS FIRST, draft_id NULLS FIRST) AS session_end,
         count(*) AS drafts
  FROM s WHERE is_msg = 0 GROUP BY room, name, sid),
ds AS (SELECT room, name, timestamp, CASE WHEN label = 'POSITIVE' THEN score ELSE -score END AS sentiment
       FROM chat_scores WHERE topic = 'drafts-sentiment'),
located AS (SELECT s.room, s.name, s.session_start, d.timestamp, d.sentiment
            FROM ds d JOIN sessions s ON d.room = s.room AND d.name = s.name
             AND d.timestamp >= s.session_start AND d.timestamp < s.session_end
            WHERE d.sentiment <> 0),
mood AS (SELECT room, name, session_start, arg_max(sentiment, (timestamp, sentiment)) AS sentiment
         FROM located GROUP BY room, name, session_start),
sm AS (SELECT s.*, m.sentiment FROM sessions s LEFT JOIN mood m USING (room, name, session_start))
"""

TYPING_SESSIONS_SQL = _SESSIONS_SQL + "SELECT room, name, session_start, session_end, drafts FROM sessions"

TYPING_SENTIMENT_SQL = _SESSIONS_SQL + "SELECT room, name, session_start, sentiment FROM mood"

MOOD_BUCKETS_SQL = _SESSIONS_SQL + """
SELECT room, count(*) FILTER (WHERE sentiment > 0.5) AS happy,
       count(*) FILTER (WHERE sentiment > -0.5 AND sentiment < 0.5) AS neutral,
       count(*) FILTER (WHERE sentiment < -0.5) AS unhappy, count(*) AS sessions
FROM sm GROUP BY room
"""

DRAFT_MOOD_SQL = _SESSIONS_SQL + """
SELECT room, count(*) AS sessions, avg(coalesce(sentiment, 0.0)) AS mean_mood FROM sm GROUP BY room
"""

TYPING_SUMMARY_SQL = _SESSIONS_SQL + """,
last_draft AS (SELECT room, max(timestamp) AS as_of FROM chat_events WHERE topic = 'drafts' GROUP BY room),
t AS (SELECT s.room, a.as_of, (SELECT string_agg(CASE WHEN length(w) > 0
                                                  THEN upper(w[1]) || lower(w[2:]) ELSE w END, ' ')
                               FROM unnest(string_split(s.name, ' ')) AS u(w)) AS n
      FROM sessions s JOIN last_draft a USING (room) WHERE s.session_start <= a.as_of AND a.as_of < s.session_end),
g AS (SELECT room, as_of, count(*) AS typing, min(n) AS a, max(n) AS b FROM t GROUP BY room, as_of)
SELECT room, as_of, typing,
       CASE WHEN typing = 1 THEN '<b>' || a || '</b> is typing...'
            WHEN typing = 2 THEN '<b>' || a || ' and ' || b || '</b> are typing...'
            ELSE '<b>' || CAST(typing AS VARCHAR) || '</b> users are typing...' END AS summary
FROM g
"""

DISTINCT_TYPERS_SQL = """
WITH d AS (SELECT DISTINCT room, timestamp, name FROM chat_events WHERE topic = 'drafts'),
s AS (SELECT c.room, c.name, CASE WHEN label = 'POSITIVE' THEN score ELSE -score END AS sentiment
      FROM chat_scores c SEMI JOIN d USING (room, timestamp, name) WHERE c.topic = 'drafts-sentiment'),
r AS (SELECT DISTINCT room FROM d),
a AS (SELECT room, count(DISTINCT name) FILTER (WHERE sentiment > 0) AS happy_typers,
             count(DISTINCT name) FILTER (WHERE sentiment < 0) AS unhappy_typers FROM s GROUP BY room)
SELECT r.room, coalesce(happy_typers, 0) AS happy_typers, coalesce(unhappy_typers, 0) AS unhappy_typers
FROM r LEFT JOIN a USING (room)
"""

DEBOUNCE_SQL = """
WITH e AS (SELECT DISTINCT * FROM chat_events WHERE topic IN ('drafts', 'messages')),
d AS (SELECT *, lead(timestamp) OVER (PARTITION BY room, name
                                      ORDER BY timestamp, message NULLS FIRST, draft_id NULLS FIRST) AS n_ts
      FROM e WHERE topic = 'drafts'),
m AS (SELECT room, name, message, timestamp FROM e WHERE topic = 'messages')
SELECT room, name, timestamp, draft_id, message FROM d
WHERE (n_ts IS NULL OR n_ts >= timestamp + 300000000)
  AND NOT EXISTS (SELECT 1 FROM m WHERE m.room = d.room AND m.name = d.name AND m.message = d.message
                  AND m.timestamp >= d.timestamp - 300000000 AND m.timestamp <= d.timestamp)
"""

EDIT_GROUPS_SQL = """
WITH e AS (SELECT DISTINCT * FROM chat_events WHERE topic IN ('drafts', 'messages')),
o AS (SELECT *, CASE WHEN topic = 'messages' THEN 1 ELSE 0 END AS is_msg FROM e),
g AS (SELECT *, coalesce(sum(CASE WHEN is_msg = 1 OR message = '' THEN 1 ELSE 0 END)
                  OVER (PARTITION BY room, name ORDER BY timestamp, is_msg, message NULLS FIRST, draft_id NULLS FIRST
                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)::BIGINT AS edit_group FROM o)
SELECT room, name, timestamp, edit_group FROM g WHERE is_msg = 0
"""

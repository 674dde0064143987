"""Reconstruct chats from the quotes in email and forum messages, using only Spark SQL functions.

A line's quote level is its number of leading ">". Each level of a message is split into sentences,
which are hashed ignoring case, whitespace and punctuation, so trimmed or rewrapped quotes still
match. A quote is first joined to an earlier message in the thread whose entire body matches it.
Only unmatched quotes fall back to matching by sentence and, because a quote may start or end
mid-sentence, by sliding word windows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lauter.llm.support.frames import prevent_broadcast
from lauter.operators.joins import salted_join, prefilter_by_keys, tile_skewed_keys
from lauter.scratch import Materializer, materialize_table, workspace

_ATTRIBUTION_PATTERN = r"(?iU)\b(wrote|writes|said|schrieb|a écrit|escribió)\b"
_SENTENCE_ENDS = ".!?。！？"

# In scripts that are written without spaces, each character counts as a word.
_UNSPACED_SCRIPT_RANGES = r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u9FFF"
_WORD_PATTERN = (
    rf"[\p{{L}}\p{{M}}\p{{N}}&&[^{_UNSPACED_SCRIPT_RANGES}]]++|[\p{{L}}\p{{N}}]"
)
_WINDOW_WORDS = 4

# A source must match this many alphanumeric characters of a quote, or half of them if that is less.
_MIN_MATCH_CHARS = 24

# A context match weighs less than one character, so it only breaks ties.
_CONTEXT_CHARS = 0.5


def link_replies(messages: DataFrame) -> DataFrame:
    """Link each message to its parent, strip its quotes and assign its conversation position.

    `messages` has `thread` (the scope for quote lookups, such as a topic or a whole mailing list),
    `message_id` (which sorts by send time), `role` and `text`. A message's parent is the earlier
    message that its shallowest quote matches in full. Failing that, it is the most quoted message
    at the shallowest level with a known source. Ties go to a candidate whose own quote matches the
    next quote level, then to the latest. The first reply to a message continues its conversation.
    Each later reply, and each message without a parent, starts a new conversation, so no text is
    duplicated.

    Returns one row per distinct message: `thread`, `conversation` (a hash of its first message),
    zero-based `position`, `message_id`, `reply_to`, `quote_level`, `role`, and `text` stripped of
    quotes, attribution lines and leading and trailing newlines. Identical rows are deduplicated,
    while different rows with the same id are separate messages. Null text is treated as empty,
    null threads form one thread, and null ids sort first. Empty input returns an empty result.
    """
    with workspace(messages.sparkSession) as materialize:
        parsed = materialize(_parse_messages(messages))
        replies = _find_parents(parsed, materialize)
        enriched = parsed.select("message", "role", "text").dropDuplicates(["message"])
        for lookup in (replies, _compute_conversation_positions(replies, materialize)):
            enriched = enriched.join(prevent_broadcast(lookup), "message", "left")
        linked = enriched.select(
            "message.thread",
            F.xxhash64(F.coalesce("head", "message")).alias("conversation"),
            F.coalesce("position", F.lit(0)).alias("position"),
            "message.message_id",
            F.col("parent.message_id").alias("reply_to"),
            "quote_level",
            "role",
            "text",
        )
        return materialize_table(linked, "replies")


def build_chats(linked: DataFrame, turns_per_part: int = 64) -> DataFrame:
    """Aggregate `link_replies` output into `messages`, ordered arrays of `role` and `content`.

    Long conversations are split by `part` to bound the row size. `reply_to` is the parent of the
    part's first message.
    """
    turn = F.struct(
        "position", "message_id", "reply_to", "role", F.col("text").alias("content")
    )
    part = F.floor(F.col("position") / turns_per_part).alias("part")
    chats = linked.groupBy("thread", "conversation", part).agg(
        F.sort_array(F.collect_list(turn)).alias("turns")
    )
    return chats.select(
        "thread",
        "conversation",
        "part",
        F.col("turns")[0]["reply_to"].alias("reply_to"),
        F.col("turns.message_id").alias("message_ids"),
        F.arrays_zip("turns.role", "turns.content").alias("messages"),
    )


def _parse_messages(messages: DataFrame) -> DataFrame:
    """Parse each `message` into its unquoted `text` and the hashed `passages` of its `levels`.

    `said` is a single hash of all unquoted passages, and `quotes` has one hash per quote level,
    shallowest first. Quoted levels keep their `wording` so word windows can be built on demand.
    """

    def parse_line(line: Column, unspaced: Column) -> Column:
        level = F.length(F.regexp_extract(unspaced, r"^>*+", 0))
        return F.struct(
            level.alias("level"), line.alias("line"), unspaced.alias("unspaced")
        )

    def is_content(line: Column, index: Column) -> Column:
        next_level = F.greatest(
            *(F.get("lines", index + offset)["level"] for offset in (1, 2))
        )
        opens_quote = F.rtrim(line["line"]).endswith(":") & (next_level > line["level"])
        return ~F.coalesce(
            opens_quote & line["line"].rlike(_ATTRIBUTION_PATTERN), F.lit(False)
        )

    def parse_level(level: Column) -> Column:
        def text_or_separator(line: Column) -> Column:
            has_text = (line["level"] == level) & (
                F.octet_length(line["unspaced"]) > level
            )
            return F.when(has_text, line["unspaced"]).otherwise(".")

        def hash_sentence(sentence: Column) -> Column:
            passage = F.xxhash64(F.col("message.thread"), sentence)
            return F.struct(
                passage.alias("passage"), F.length(sentence).alias("n_chars")
            )

        text = F.lower(F.array_join(F.transform("lines", text_or_separator), ""))
        cleaned = F.regexp_replace(text, rf"[^\p{{L}}\p{{N}}{_SENTENCE_ENDS}]++", "")
        sentences = F.array_distinct(
            F.array_remove(F.split(cleaned, f"[{_SENTENCE_ENDS}]"), "")
        )
        quoted_lines = F.filter(
            "lines", lambda line: (line["level"] == level) & (level > 0)
        )
        return F.struct(
            level.alias("level"),
            F.transform(sentences, hash_sentence).alias("passages"),
            F.array_join(quoted_lines["line"], " ").alias("wording"),
        )

    def hash_level(level: Column) -> Column:
        passage = F.xxhash64(level["passages"])
        return F.struct(level["level"].alias("quote_level"), passage.alias("passage"))

    text = F.coalesce("text", F.lit(""))
    lf_text = F.replace(text, F.lit("\r\n"), F.lit("\n"))
    unspaced = F.replace(F.replace(lf_text, F.lit(" ")), F.lit("\t"))
    with_lines = messages.select(
        F.struct("thread", "message_id", F.xxhash64("role", text).alias("hash")).alias(
            "message"
        ),
        F.col("role").cast("string"),
        F.zip_with(F.split(lf_text, "\n"), F.split(unspaced, "\n"), parse_line).alias(
            "lines"
        ),
    )
    body_lines = F.filter("lines", lambda line: line["level"] == 0)["line"]
    with_levels = with_lines.withColumn("lines", F.filter("lines", is_content)).select(
        "message",
        "role",
        F.btrim(F.array_join(body_lines, "\n"), F.lit("\n")).alias("text"),
        F.transform(F.array_distinct("lines.level"), parse_level).alias("levels"),
    )
    hashes = F.transform(
        F.filter("levels", lambda level: F.size(level["passages"]) > 0), hash_level
    )
    body_hash = F.get(F.filter(hashes, lambda x: x["quote_level"] == 0), 0)["passage"]
    quote_hashes = F.sort_array(F.filter(hashes, lambda x: x["quote_level"] > 0))
    return with_levels.withColumns({"said": body_hash, "quotes": quote_hashes})


def _find_parents(parsed: DataFrame, materialize: Materializer) -> DataFrame:
    """Return the `parent` and `quote_level` of each `message` that replies to another."""
    parents = matched = materialize(_match_full_quotes(parsed, materialize))
    unmatched = parsed.filter(F.size("quotes") > 0).select("message").distinct()
    thread_key = F.xxhash64("message.thread").alias("thread")
    is_shallowest = F.col("level") == F.get("quotes", 0)["quote_level"]
    for level_filter in (is_shallowest, ~is_shallowest):
        unmatched = materialize(
            unmatched.join(prevent_broadcast(matched), "message", "anti")
        )
        if unmatched.isEmpty():
            break
        threads = unmatched.select(thread_key).distinct()
        candidates = prefilter_by_keys(
            parsed.select("*", thread_key), threads, ["thread"]
        )
        replies = candidates.join(unmatched, "message", "left_semi").dropDuplicates(
            ["message"]
        )
        quoted = materialize(_extract_quoted_passages(replies, level_filter))
        matched = materialize(
            _find_most_quoted_parents(
                quoted, _extract_own_passages(candidates), materialize
            )
        )
        parents = parents.unionByName(matched)
    return parents


def _match_full_quotes(parsed: DataFrame, materialize: Materializer) -> DataFrame:
    """Find parents for messages whose shallowest quote matches an earlier message's full body."""

    def explode_join_keys(text_hash: Column, context_hash: Column) -> Column:
        context_key = F.when(
            context_hash.isNotNull(), F.xxhash64(text_hash, context_hash)
        )
        return F.posexplode(F.array_compact(F.array(text_hash, context_key))).alias(
            "fit", "passage"
        )

    first_quote = F.get("quotes", 0)
    second_quote = F.get("quotes", 1)
    sources = parsed.filter("said is not null").select(
        "message", explode_join_keys(F.col("said"), first_quote["passage"])
    )
    quoted = parsed.filter(F.size("quotes") > 0).select(
        "message",
        first_quote["quote_level"].alias("quote_level"),
        explode_join_keys(first_quote["passage"], second_quote["passage"]),
    )
    matches = _join_latest_source_messages(quoted, sources, materialize).groupBy(
        "message", "quote_level"
    )
    return matches.agg(F.max_by("parent", "fit").alias("parent"))


def _join_latest_source_messages(
    quoted: DataFrame, sources: DataFrame, materialize: Materializer
) -> DataFrame:
    """As-of join each `quoted` row to the latest earlier source of its `passage`, as `parent`.

    Unmatched rows are dropped. Both sides are range-partitioned together into buckets of similar
    size, so a skewed passage spans several tasks, and only each bucket's last source is carried
    forward. `n_authors` counts earlier sources in the row's bucket, to estimate passage frequency.
    """
    events = quoted.withColumn("says", F.lit(False)).unionByName(
        sources.withColumn("says", F.lit(True)), allowMissingColumns=True
    )
    partitioned = events.repartitionByRange("passage", "message", "says")
    events = materialize(partitioned.withColumn("bucket", F.spark_partition_id()))

    source = F.when(F.col("says"), F.struct("passage", "message"))
    last_sources = events.groupBy("bucket").agg(F.max(source).alias("last"))
    prior_buckets = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carryover = last_sources.select(
        "bucket", F.max("last").over(prior_buckets).alias("nearest")
    )

    passage_window = Window.partitionBy("bucket", "passage").orderBy("message", "says")
    running_window = passage_window.rowsBetween(Window.unboundedPreceding, 0)
    latest_source = F.coalesce(
        F.last(source, ignorenulls=True).over(running_window), "nearest"
    )
    joined = events.join(F.broadcast(carryover), "bucket").withColumns(
        {"nearest": latest_source, "n_authors": F.count_if("says").over(running_window)}
    )
    return joined.filter("not says and nearest.passage = passage").select(
        *quoted.columns, "n_authors", F.col("nearest.message").alias("parent")
    )


def _word_windows(text_col: str) -> Column:
    """Hash each sliding window of `_WINDOW_WORDS` words as a `passage` with its added `n_chars`."""

    def hash_window(window: Column, index: Column) -> Column:
        words = [window[str(n)] for n in range(_WINDOW_WORDS)]
        added_text = F.when(index == 0, F.concat(*words)).otherwise(words[-1])
        passage = F.xxhash64(F.col("message.thread"), window)
        return F.struct(passage.alias("passage"), F.length(added_text).alias("n_chars"))

    def build_windows(words: Column) -> Column:
        n_windows = F.greatest(F.size(words) - _WINDOW_WORDS + 1, F.lit(0))
        shifted = (F.slice(words, n + 1, n_windows) for n in range(_WINDOW_WORDS))
        return F.transform(F.arrays_zip(*shifted), hash_window)

    # Wrap the words in a single-element array so the regex is evaluated once, not once per use.
    return F.transform(
        F.array(F.regexp_extract_all(F.lower(text_col), F.lit(_WORD_PATTERN), 0)),
        build_windows,
    )[0]


def _extract_own_passages(parsed: DataFrame) -> DataFrame:
    """Return each unquoted `passage` of a `message`, plus its shallowest quote as context."""
    sentences = F.flatten(
        F.filter("levels", lambda level: level["level"] == 0)["passages"]
    )
    context = F.transform(F.slice("quotes", 1, 1), lambda quote: quote["passage"])
    passages = F.concat(sentences["passage"], _word_windows("text")["passage"], context)
    return parsed.select("message", F.explode(passages).alias("passage"))


def _extract_quoted_passages(parsed: DataFrame, level_filter: Column) -> DataFrame:
    """Return each quoted `passage` matching `level_filter`, plus the next level as context.

    Each level yields two `quote` values, scored separately: one for sentences, one for windows.
    """

    def to_context_passage(quote: Column) -> Column:
        return F.struct(
            quote["passage"].alias("passage"), F.lit(_CONTEXT_CHARS).alias("n_chars")
        )

    levels = (
        parsed.select("message", "quotes", F.inline("levels"))
        .filter("level > 0")
        .filter(level_filter)
    )
    segmentations = F.posexplode(F.array("passages", _word_windows("wording"))).alias(
        "cut", "passages"
    )
    level_chars = F.aggregate("passages.n_chars", F.lit(0), lambda acc, n: acc + n)
    min_chars = F.least(F.ceil(level_chars / 2), F.lit(_MIN_MATCH_CHARS)).alias(
        "needed"
    )
    deeper_quotes = F.filter(
        "quotes", lambda quote: quote["quote_level"] > F.col("level")
    )
    passages = F.concat(
        "passages", F.transform(F.slice(deeper_quotes, 1, 1), to_context_passage)
    )
    return (
        levels.select("message", "quotes", "level", segmentations)
        .withColumn("quote", F.struct("level", "cut", min_chars))
        .select("message", "quote", F.inline(F.when(F.size("passages") > 0, passages)))
    )


def _find_most_quoted_parents(
    quoted: DataFrame, sources: DataFrame, materialize: Materializer
) -> DataFrame:
    """Find each message's parent: the earlier message that overlaps most with its `quoted` text.

    The latest source of each passage is scored first, against the whole quote. A candidate that
    contains every passage with a known source is optimal. Otherwise the quote is joined to all
    sources of its passages, pruning the most frequent passages whose combined weight is below the
    best score.
    """
    sources = materialize(prefilter_by_keys(sources, quoted, ["passage"]).distinct())
    parent_passages = sources.withColumnRenamed("message", "parent")
    matched = materialize(_join_latest_source_messages(quoted, sources, materialize))
    quote_keys = ["message", "quote"]

    def select_best_candidates(candidates: DataFrame) -> DataFrame:
        candidates = prevent_broadcast(
            candidates.select(*quote_keys, "parent").distinct()
        )
        pairs = matched.drop("parent").join(candidates, quote_keys)
        overlap = salted_join(
            pairs,
            prevent_broadcast(parent_passages),
            ["passage", "parent"],
            spread_by="message",
        )
        scores = overlap.groupBy(*quote_keys, "parent").agg(
            F.sum("n_chars").alias("n_chars")
        )
        return materialize(
            scores.groupBy(*quote_keys).agg(
                F.max(F.struct("n_chars", "parent")).alias("best")
            )
        )

    best_matches = select_best_candidates(matched)
    quote_window = Window.partitionBy(*quote_keys)
    char_totals = {
        "in_all": F.sum("n_chars").over(quote_window),
        "with_commoner": F.sum("n_chars").over(
            quote_window.orderBy(F.desc("n_authors"), "passage")
        ),
    }
    probe_passages = materialize(
        matched.join(prevent_broadcast(best_matches), quote_keys)
        .withColumns(char_totals)
        .filter(
            "in_all > best.n_chars and with_commoner >= greatest(best.n_chars, quote.needed)"
        )
        .select(*quote_keys, "passage")
    )
    if not probe_passages.isEmpty():
        tiled_parents, probe_passages = tile_skewed_keys(
            parent_passages, probe_passages, "passage", spread_by="message"
        )
        joined = probe_passages.join(
            prevent_broadcast(tiled_parents), ["passage", "tile"]
        )
        best_matches = best_matches.union(
            select_best_candidates(joined.filter(F.col("parent") < F.col("message")))
        )

    best = F.max(
        F.struct((-F.col("quote.level")).alias("height"), "best.n_chars", "best.parent")
    )
    return (
        best_matches.filter("best.n_chars >= quote.needed")
        .groupBy("message")
        .agg((-best["height"]).alias("quote_level"), best["parent"].alias("parent"))
    )


def _compute_conversation_positions(
    replies: DataFrame, materialize: Materializer
) -> DataFrame:
    """Compute the `head` and `position` of each message that continues a conversation.

    Uses pointer jumping, doubling the distance covered on each iteration. Conversations do not
    branch, so no two unresolved messages point to the same ancestor and the join has no hot keys.
    """
    first_replies = replies.groupBy(F.col("parent").alias("head")).agg(
        F.min("message").alias("message"), F.lit(1).cast("long").alias("position")
    )
    chains = latest = materialize(first_replies.withColumn("open", F.lit(True)))
    while not (pending := latest.filter("open")).isEmpty():
        ancestors = chains.select(
            F.col("message").alias("head"), F.struct("*").alias("earlier")
        )
        updated = pending.join(prevent_broadcast(ancestors), "head", "left").select(
            F.coalesce("earlier.head", "head").alias("head"),
            "message",
            (F.col("position") + F.coalesce("earlier.position", F.lit(0))).alias(
                "position"
            ),
            F.coalesce("earlier.open", F.lit(False)).alias("open"),
        )
        latest = materialize(updated)
        chains = chains.filter("not open").union(latest)
    return chains.drop("open")

"""Model features derived from the behaviour fact.

Positions: a fact's ``page_depth`` numbers its session 1..n in session order
(event time, then event id) without gaps. Looking at the previous row is
therefore an equi-join on (session, depth - 1), which spreads even the largest
session evenly over the cluster, instead of a window partitioned by session.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickpulse.functions.columns import is_anonymous_user, normalize_state, query_value, unmatched_key
from clickpulse.session import materialize

TERMINAL_STATES = ["/logout", "/delete_user"]
CATEGORIES = ["Books", "Electronics", "Gaming", "Home", "Fashion"]


def normalized(facts: DataFrame) -> DataFrame:
    """Facts with both states normalized and a terminal flag per row."""
    cur, nxt = normalize_state("current_state"), normalize_state("next_state")
    return (facts.withColumn("current_state", cur).withColumn("next_state", nxt)
            .withColumn("is_terminal", F.col("current_state").isin(TERMINAL_STATES)
                        | F.col("next_state").isin(TERMINAL_STATES)))


def normalize_states(facts: DataFrame) -> DataFrame:
    return normalized(facts).select("session_id", "event_id", "current_state", "next_state")


def session_labels(facts: DataFrame) -> DataFrame:
    """1 (complete) if any row's current or next state is terminal, else 0 (drop-off)."""
    return (normalized(facts).groupBy("session_id")
            .agg(F.max(F.col("is_terminal").cast("int")).alias("label")))


def previous_row(df: DataFrame, cols: list[str], offset: int = 1, prefix: str = "prev_") -> DataFrame:
    """Adds ``prefix + col`` holding the value ``offset`` rows back in the session (NULL if none)."""
    back = df.select("session_id", (F.col("page_depth") + offset).alias("page_depth"),
                     *[F.col(c).alias(prefix + c) for c in cols])
    return df.join(back, ["session_id", "page_depth"], "left")


def event_deltas(facts: DataFrame) -> DataFrame:
    """Seconds since the previous row and non-negative steps of depth, searches, cart adds."""
    f = facts.select("session_id", "event_id", "page_depth", "event_time", "search_count",
                     "cart_item_count")
    p = previous_row(f, ["event_time", "page_depth", "search_count", "cart_item_count"],
                     prefix="p_")
    gap = F.coalesce((F.unix_micros("event_time") - F.unix_micros("p_event_time")) / F.lit(1e6),
                     F.lit(0.0))

    def step(c: str) -> Column:
        return F.greatest(F.col(c) - F.coalesce(F.col("p_" + c), F.lit(0)), F.lit(0)).cast("bigint")

    return p.select("session_id", "event_id", gap.cast("double").alias("gap_sec"),
                    step("page_depth").alias("depth_step"), step("search_count").alias("search_step"),
                    step("cart_item_count").alias("cart_step"))


def session_prefix(facts: DataFrame, k: int = 5) -> DataFrame:
    """The first k rows of each session; terminal rows masked; short sessions padded.

    A terminal row keeps its depth but gets empty states, zero gap and steps,
    and the previous row's original time (its own on the first row). Sessions
    shorter than k get pad rows repeating the last row's time and depth.
    """
    # Only the first k rows of a session take part, so a per-session window
    # here sorts at most k rows.
    n = normalized(facts).filter(F.col("page_depth") <= k)
    w = Window.partitionBy("session_id").orderBy("page_depth")

    def step(c: str) -> Column:
        return F.greatest(F.col(c) - F.coalesce(F.lag(c).over(w), F.lit(0)), F.lit(0))

    rows = n.select(
        "session_id", "page_depth", "current_state", "next_state", "event_time", "is_terminal",
        F.lag("event_time").over(w).alias("o_event_time"),
        F.coalesce((F.unix_micros("event_time") - F.unix_micros(F.lag("event_time").over(w)))
                   / F.lit(1e6), F.lit(0.0)).cast("double").alias("gap_sec"),
        step("search_count").alias("search_step"), step("cart_item_count").alias("cart_step"))
    term = F.col("is_terminal")
    real = rows.select(
        "session_id", F.col("page_depth").cast("int").alias("pos"),
        F.when(term, "").otherwise(F.col("current_state")).alias("current_state"),
        F.when(term, "").otherwise(F.col("next_state")).alias("next_state"),
        F.when(term, F.coalesce("o_event_time", "event_time")).otherwise(F.col("event_time"))
        .alias("event_time"),
        "page_depth",
        F.when(term, 0.0).otherwise(F.col("gap_sec")).alias("gap_sec"),
        F.when(term, 0).otherwise(F.col("search_step")).cast("bigint").alias("search_step"),
        F.when(term, 0).otherwise(F.col("cart_step")).cast("bigint").alias("cart_step"),
        F.lit(False).alias("is_pad"))
    last = (real.groupBy("session_id")
            .agg(F.max_by(F.struct("pos", "event_time", "page_depth"), "pos").alias("l"))
            .filter(F.col("l.pos") < k))
    pads = last.select(
        "session_id", F.explode(F.sequence(F.col("l.pos") + 1, F.lit(k))).alias("pos"),
        F.lit("").alias("current_state"), F.lit("").alias("next_state"),
        F.col("l.event_time").alias("event_time"), F.col("l.page_depth").alias("page_depth"),
        F.lit(0.0).alias("gap_sec"), F.lit(0).cast("bigint").alias("search_step"),
        F.lit(0).cast("bigint").alias("cart_step"), F.lit(True).alias("is_pad"))
    return real.unionByName(pads)


def top_bigrams(facts: DataFrame, k: int = 50) -> DataFrame:
    """Commonest adjacent state pairs (current, next) without terminal or empty states."""
    n = normalized(facts)
    ok = (~F.col("current_state").isin(TERMINAL_STATES) & ~F.col("next_state").isin(TERMINAL_STATES)
          & (F.col("current_state") != "") & (F.col("next_state") != ""))
    pairs = (n.filter(ok).groupBy(F.col("current_state").alias("first_state"),
                                  F.col("next_state").alias("second_state"))
             .agg(F.count(F.lit(1)).alias("pairs")))
    order = [F.col("pairs").desc(), F.col("first_state"), F.col("second_state")]
    top = pairs.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "first_state", "second_state", "pairs")


def state_vocabulary(facts: DataFrame) -> DataFrame:
    """Distinct non-empty states numbered from 2 in code-point order (0 pad, 1 unknown).

    The numbering window runs over the distinct states only.
    """
    n = normalized(facts)
    states = (n.select(F.col("current_state").alias("state"))
              .unionByName(n.select(F.col("next_state").alias("state")))
              .filter(F.col("state") != "").distinct())
    return states.select("state", (F.row_number().over(Window.orderBy("state")) + 1)
                         .cast("int").alias("state_id"))


def encode_states(df: DataFrame, vocab: DataFrame, col: str, out: str) -> DataFrame:
    """Adds ``out`` = vocabulary id of ``col`` (1 when unknown). The vocabulary has one row per page and is broadcast."""
    v = vocab.select(F.col("state").alias(col), F.col("state_id").alias(out))
    return df.join(F.broadcast(v), col, "left").withColumn(out, F.coalesce(F.col(out), F.lit(1)))


def previous_states(facts: DataFrame, carried: list[str] | None = None) -> DataFrame:
    """Vocabulary id of each row's state and of the states one and two rows back (0 if none).

    ``carried`` columns of the normalized facts are returned too, which saves joining them by event.
    """
    carried = list(carried or [])
    n = normalized(facts).select("session_id", "event_id", "page_depth", "current_state",
                                 *[F.col(c).alias(f"_{c}") for c in carried])
    ids = encode_states(n, state_vocabulary(facts), "current_state", "state_id")
    p1 = previous_row(ids, ["state_id"], 1, prefix="p1_")
    p2 = previous_row(p1, ["state_id"], 2, prefix="p2_")
    return p2.select("session_id", "event_id", "state_id",
                     F.coalesce("p1_state_id", F.lit(0)).alias("prev1"),
                     F.coalesce("p2_state_id", F.lit(0)).alias("prev2"),
                     *[F.col(f"_{c}").alias(c) for c in carried])


def session_sequences(facts: DataFrame, length: int = 50) -> DataFrame:
    """Padded state-id inputs and next-state labels per session of 2+ rows.

    Only the first length + 1 positions of a session can appear in its
    arrays, so the collected group per session is bounded by that.
    """
    n = normalized(facts).filter(F.col("page_depth") <= length + 1)
    ids = encode_states(n, state_vocabulary(facts), "current_state", "sid")
    seq = (ids.groupBy("session_id")
           .agg(F.array_sort(F.collect_list(F.struct("page_depth", "sid"))).alias("s"))
           .filter(F.size("s") >= 2))
    ids_arr = F.transform("s", lambda x: x["sid"])
    m = F.size("s")
    inputs = F.slice(ids_arr, 1, m - 1)
    labels = F.slice(ids_arr, 2, m - 1)

    def pad(a: Column) -> Column:
        return F.concat(a, F.array_repeat(F.lit(0), F.lit(length) - F.size(a)))

    return seq.select("session_id", pad(inputs).alias("inputs"), pad(labels).alias("labels"),
                      pad(F.array_repeat(F.lit(1), m - 1)).alias("mask"))


def session_demographics(facts: DataFrame) -> DataFrame:
    """First valid gender (F 0, M 1) and first age seen with a real user, per session."""
    g = F.upper(F.trim("gender"))
    g = F.when(g == "FEMALE", "F").when(g == "MALE", "M").otherwise(g)
    gender_num = F.when(g == "F", 0).when(g == "M", 1)
    real_user = ~is_anonymous_user("log_user_id") & F.col("age").isNotNull()
    return facts.groupBy("session_id").agg(
        F.min_by(gender_num, F.when(gender_num.isNotNull(), F.col("page_depth"))).alias("gender"),
        F.min_by(F.col("age"), F.when(real_user, F.col("page_depth"))).alias("age"))


def prelogin_rows(facts: DataFrame, min_events: int = 2) -> DataFrame:
    """Facts before the session's first real user id, for sessions with at least
    ``min_events`` of them (normalized states)."""
    first_login = (facts.groupBy("session_id")
                   .agg(F.min(F.when(~is_anonymous_user("log_user_id"), F.col("page_depth")))
                        .alias("_login"),
                        F.max("page_depth").alias("_n")))
    keep = first_login.withColumn("_pre", F.coalesce(F.col("_login") - 1, F.col("_n"))) \
        .filter(F.col("_pre") >= min_events).select("session_id", "_pre")
    return (normalized(facts).join(keep, "session_id")
            .filter(F.col("page_depth") <= F.col("_pre")).drop("_pre"))


def prelogin_events(facts: DataFrame, min_events: int = 2) -> DataFrame:
    return prelogin_rows(facts, min_events).select("session_id", "event_id", "current_state",
                                                   "event_time")


def resolve_event_category(facts: DataFrame, products: DataFrame, keyword_map: DataFrame) -> DataFrame:
    """Category by numeric product id, else by search keyword, else the page's ``name=``
    text; HTML tags removed, trimmed, empty to NULL. Needs ``query_params`` on facts.

    Most rows have no product or no keyword. Their join key is one of many short values that
    match nothing, as they would all hash to one join partition otherwise.
    """
    by_product = products.select(F.col("id").alias("_pid"), F.col("category").alias("_pcat"))
    by_keyword = keyword_map.select(F.col("keyword").alias("_kw"), F.col("category").alias("_kcat"))
    unmatched = unmatched_key()
    f = (facts.withColumn("_pid", F.coalesce(F.when(F.col("product_id").rlike("^[0-9]+$"), F.col("product_id")), unmatched))
         .withColumn("_kw", F.coalesce(F.lower(F.trim("search_keyword")), unmatched)))
    j = f.join(by_product, "_pid", "left").join(by_keyword, "_kw", "left")
    raw = F.coalesce("_pcat", "_kcat", query_value("query_params", "name"))
    clean = F.trim(F.regexp_replace(raw, "<[^>]*>", ""))
    return j.withColumn("category", F.when(clean != "", clean)).drop("_pid", "_kw", "_pcat", "_kcat")


@F.pandas_udf(T.StringType())
def nfkc(values):
    """Unicode NFKC normalization (full-width letters become plain)."""
    import unicodedata
    return values.map(lambda v: None if v is None else unicodedata.normalize("NFKC", v))


def normalize_categories(df: DataFrame, col: str = "category") -> DataFrame:
    """Trim and NFKC-normalize a text column, keeping NULLs.

    The Python step runs on the distinct values only and is joined back.
    """
    distinct = df.select(col).filter(F.col(col).isNotNull()).distinct()
    mapped = distinct.select(col, nfkc(F.trim(F.col(col))).alias("_norm"))
    return df.join(mapped, col, "left").withColumn(col, F.col("_norm")).drop("_norm")


def prelogin_features(pre: DataFrame) -> DataFrame:
    """Nine behaviour numbers per session from pre-login rows with categories."""
    first = F.min_by("event_time", "page_depth")
    return pre.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.sum("search_count").cast("bigint").alias("search_count_sum"),
        F.sum("cart_item_count").cast("bigint").alias("cart_item_count_sum"),
        F.avg("page_depth").alias("page_depth_mean"),
        F.avg("last_action_elapsed").alias("last_elapsed_mean"),
        # Distinct pages and categories per session are bounded by the endpoint and
        # category vocabularies; sets avoid the row expansion of two distinct counts.
        F.size(F.collect_set("current_state")).cast("bigint").alias("unique_pages"),
        F.size(F.collect_set("category")).cast("bigint").alias("unique_categories"),
        F.hour(first).alias("start_hour"),
        F.weekday(first).alias("start_weekday"))


def category_pivot(pre: DataFrame, categories: list[str] | None = None) -> DataFrame:
    """Per session: count, share and log(1 + count) of pre-login rows per category."""
    cats = categories or CATEGORIES
    norm = normalize_categories(pre)
    agg = norm.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count_if(F.col("category") == c).alias(f"c_{c}") for c in cats])
    cols = ["session_id"]
    for c in cats:
        cnt = F.col(f"c_{c}")
        cols += [cnt.alias(f"c_{c}"), (cnt / F.col("_n")).alias(f"share_{c}"),
                 F.log1p(cnt).alias(f"log_{c}")]
    return agg.select(*cols)


def labelled_sessions(features: DataFrame, demographics: DataFrame) -> DataFrame:
    """Sessions in both the feature table and the labels (non-NULL gender)."""
    labels = demographics.filter(F.col("gender").isNotNull()) \
        .select("session_id", F.col("gender").alias("label"))
    return labels.join(features, "session_id")


def scale_features(df: DataFrame, cols: list[str], key: str = "session_id",
                   method: str = "standard") -> DataFrame:
    """Replace each column by (x - centre) / spread, as doubles; NULL stays NULL.

    ``standard``: mean and sample standard deviation (0 where it is 0).
    ``robust``: median and interquartile range from approximate quantiles.
    """
    if method not in ("standard", "robust"):
        raise ValueError(f"unknown method {method!r}")
    # Stored, because both the statistics and the result read it.
    df = materialize(df.select(key, *cols))
    if method == "standard":
        stats = df.agg(*[F.avg(c).alias(f"m_{c}") for c in cols],
                       *[F.stddev_samp(c).alias(f"s_{c}") for c in cols])
    else:
        stats = df.agg(*[F.percentile_approx(c, 0.5).alias(f"m_{c}") for c in cols],
                       *[(F.percentile_approx(c, 0.75) - F.percentile_approx(c, 0.25)).alias(f"s_{c}")
                         for c in cols])
    row = stats.first()
    out = [F.col(key)]
    for c in cols:
        m, s = row[f"m_{c}"], row[f"s_{c}"]
        if not s:
            z = F.when(F.col(c).isNull(), F.lit(None).cast("double")).otherwise(F.lit(0.0))
        else:
            z = (F.col(c).cast("double") - F.lit(m)) / F.lit(s)
        out.append(z.alias(c))
    return df.select(*out)


def _has(col: str, text: str) -> Column:
    return F.col(col).contains(text)


def session_features(prefix: DataFrame, bigrams: DataFrame, k: int = 50) -> DataFrame:
    """Drop-off features per session from its first-K frame (``session_prefix`` rows).

    38 timing, depth, search, cart, time-of-day, entropy and flag features, and
    one count per top bigram (``bg_0`` ...). Frames have at most K rows, so the
    per-session window and collected state lists are bounded by K.
    """
    w = Window.partitionBy("session_id").orderBy("pos")
    p = (prefix.withColumn("_prev_depth", F.lag("page_depth").over(w))
         .withColumn("_next", F.lead("current_state").over(w))
         .withColumn("_t0", F.first("event_time").over(w.rowsBetween(Window.unboundedPreceding,
                                                                        Window.unboundedFollowing)))
         .withColumn("_from_start", (F.unix_micros("event_time") - F.unix_micros("_t0")) / F.lit(1e6))
         .withColumn("_rev", F.row_number().over(Window.partitionBy("session_id")
                                                 .orderBy(F.col("pos").desc()))))
    n = F.count(F.lit(1))
    dur = (F.unix_micros(F.max_by("event_time", "pos")) - F.unix_micros(F.min_by("event_time", "pos"))) / F.lit(1e6)
    first_depth, last_depth = F.min_by("page_depth", "pos"), F.max_by("page_depth", "pos")
    searches, adds = F.sum("search_step"), F.sum("cart_step")

    def first_time(text: str) -> Column:
        return F.coalesce(F.min(F.when(_has("current_state", text), F.col("_from_start"))), F.lit(-1.0))

    def last5(text: str) -> Column:
        return F.max(F.when((F.col("_rev") <= 5) & _has("current_state", text), 1).otherwise(0))

    def hit(text: str) -> Column:
        return F.max(F.when(_has("current_state", text), 1).otherwise(0))

    start_state, last_state = F.min_by("current_state", "pos"), F.max_by("current_state", "pos")
    flags = []
    for name, text in [("root", None), ("search", "/search"), ("products", "/products"),
                       ("cart", "/cart"), ("checkout", "/checkout")]:
        for where, st in (("start", start_state), ("last", last_state)):
            cond = (st == "/") if text is None else st.contains(text)
            flags.append(cond.cast("int").alias(f"{where}_is_{name}"))
    base = p.groupBy("session_id").agg(
        n.alias("n_events"), dur.alias("session_duration_sec"),
        (n / F.greatest(dur / F.lit(60.0), F.lit(1e-9))).alias("events_per_min"),
        F.avg("gap_sec").alias("gap_mean"), F.stddev_pop("gap_sec").alias("gap_std"),
        F.percentile("gap_sec", 0.95).alias("gap_p95"),
        F.max("page_depth").alias("page_depth_max"),
        ((last_depth - first_depth) / F.greatest(n - 1, F.lit(1))).alias("page_depth_slope"),
        F.count_if(F.col("page_depth") < F.col("_prev_depth")).alias("depth_backtracks"),
        searches.alias("search_delta_sum"), (searches / n).alias("search_rate"),
        adds.alias("cart_adds"), F.count_if(F.col("cart_step") > 0).alias("cart_touch_count"),
        (adds / n).alias("cart_adds_per_event"), ((searches + 1) / (adds + 1)).alias("search_to_cart_ratio"),
        F.hour(F.min_by("event_time", "pos")).alias("first_event_hour"),
        F.dayofweek(F.min_by("event_time", "pos")).isin(1, 7).cast("int").alias("is_weekend"),
        first_time("/search").alias("time_to_first_search"), first_time("/cart").alias("time_to_first_cart"),
        last5("/search").alias("last5_has_search"), last5("/cart").alias("last5_has_cart"),
        last5("/checkout").alias("last5_has_checkout"),
        F.countDistinct("current_state").alias("unique_states"),
        *flags,
        hit("/search").alias("hit_search"), hit("/products").alias("hit_products"),
        hit("/cart").alias("hit_cart"), hit("/checkout").alias("hit_checkout"))
    counts = p.groupBy("session_id", "current_state").agg(n.alias("_c")) \
        .join(base.select("session_id", "n_events"), "session_id")
    entropy = counts.groupBy("session_id").agg(
        (-F.sum((F.col("_c") / F.col("n_events")) * F.log(F.col("_c") / F.col("n_events") + F.lit(1e-12))))
        .alias("entropy_state"))
    top = F.broadcast(bigrams.select((F.col("rank") - 1).alias("_b"),
                                     F.col("first_state").alias("current_state"),
                                     F.col("second_state").alias("_next")))
    bg = (p.join(top, ["current_state", "_next"]).groupBy("session_id")
          .pivot("_b", list(range(k))).agg(n))
    bg = bg.select("session_id", *[F.coalesce(F.col(str(i)), F.lit(0)).alias(f"bg_{i}")
                                   for i in range(k)])
    out = base.join(entropy, "session_id").join(bg, "session_id", "left")
    return out.na.fill(0, [f"bg_{i}" for i in range(k)])


def revisit_features(facts: DataFrame) -> DataFrame:
    """Per-step revisit features from the third to the next-to-last event of a session.

    For a session of L events and a kept row at zero-based position i
    (2 <= i <= L-2) in ``page_depth`` order:
    ``repeat_prev`` state equals the previous state; ``prev_repeat_prev2`` the
    previous state equals the one before it; ``position_ratio`` i / max(1, L-1);
    ``seen_before`` the state occurred at an earlier kept row; ``visit_ratio``
    min(1, visits so far including this one / L); ``since_last_ratio``
    (i - position of the last earlier visit) / L, or 1 without one. Visits are
    counted over the kept rows only. Previous states come from self-joins on
    position and visits from a window per (session, state), so no session is
    collected into one array.
    """
    n = normalized(facts).select("session_id", "event_id", "page_depth", "current_state")
    lengths = n.groupBy("session_id").agg(F.count(F.lit(1)).alias("_len"))
    back = previous_row(previous_row(n, ["current_state"], 1, "p1_"), ["current_state"], 2, "p2_")
    rows = back.join(lengths, "session_id").withColumn("_i", F.col("page_depth") - 1) \
        .filter((F.col("_i") >= 2) & (F.col("_i") <= F.col("_len") - 2))
    visits = Window.partitionBy("session_id", "current_state").orderBy("page_depth")
    rows = rows.withColumn("_seen", F.row_number().over(visits)) \
        .withColumn("_last", F.lag("_i").over(visits))
    length = F.col("_len").cast("double")
    return rows.select(
        "session_id", "event_id", "page_depth", "current_state",
        (F.col("current_state") == F.col("p1_current_state")).cast("int").alias("repeat_prev"),
        (F.col("p1_current_state") == F.col("p2_current_state")).cast("int").alias("prev_repeat_prev2"),
        (F.col("_i") / F.greatest(F.col("_len") - 1, F.lit(1))).alias("position_ratio"),
        F.col("_last").isNotNull().cast("int").alias("seen_before"),
        F.least(F.lit(1.0), F.col("_seen") / length).alias("visit_ratio"),
        F.when(F.col("_last").isNull(), F.lit(1.0))
        .otherwise((F.col("_i") - F.col("_last")) / length).alias("since_last_ratio"))

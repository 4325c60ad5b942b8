"""Catalogue reports over the current games and companies.

Inputs are the current games (one row per id, newest version) and the current
companies (one row per id). Array columns are unfolded with ``explode`` after
``array_distinct`` and a NULL filter, so a game counts once per distinct id it
lists. Every report is a grouped aggregation, which Spark combines partially
before the shuffle; pair reports first collapse games with identical id sets,
then unfold each distinct set into its pairs inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ludex.functions.id_arrays import distinct_ids, unfold
from ludex.operators.developer_links import developer_links
from ludex.operators.versions import top_per_group


def games_per_genre_year(games: DataFrame, genre_names: DataFrame) -> DataFrame:
    """Current games per genre and release year, with the genre's name."""
    rows = unfold(games, "genres", "genre_id", ["id", "release_year"])
    counts = rows.groupBy("genre_id", "release_year").agg(F.count_distinct("id").alias("games"))
    names = genre_names.select(F.col("id").alias("genre_id"), F.col("name").alias("genre_name"))
    return counts.join(names, "genre_id", "left").select("genre_id", "release_year", "genre_name", "games")


def rating_by_platform(games: DataFrame) -> DataFrame:
    """Per platform: games, rated games, mean rating and the rating-count weighted mean."""
    rows = unfold(games, "platforms", "platform_id", ["id", "rating", "rating_count"])
    rating = F.col("rating").cast("double")
    weighted = F.col("rating").isNotNull() & F.col("rating_count").isNotNull() & (F.col("rating_count") > 0)
    agg = rows.groupBy("platform_id").agg(
        F.count_distinct("id").alias("games"),
        F.count("rating").alias("rated"),
        F.avg(rating).alias("mean_rating"),
        F.sum(F.when(weighted, rating * F.col("rating_count"))).alias("_num"),
        F.sum(F.when(weighted, F.col("rating_count").cast("double"))).alias("_den"),
    )
    return agg.select("platform_id", "games", "rated", "mean_rating", (F.col("_num") / F.col("_den")).alias("weighted_rating"))


def top_rated_per_genre(games: DataFrame, k: int = 10, min_ratings: int = 10) -> DataFrame:
    """The k best games per genre by total rating, among games with enough total ratings."""
    eligible = games.where(F.col("total_rating").isNotNull() & (F.col("total_rating_count") >= min_ratings))
    rows = unfold(eligible, "genres", "genre_id", ["id", "name", "total_rating", "total_rating_count"])
    order = [F.col("total_rating").desc(), F.col("total_rating_count").desc(), F.col("id").asc()]
    top = top_per_group(rows, "genre_id", order, k)
    return top.select("genre_id", "rank", "id", "name", "total_rating", "total_rating_count")


def company_portfolio(companies: DataFrame, games: DataFrame) -> DataFrame:
    """Per company: developed, published, self-published and catalogued published games."""
    dev = distinct_ids(F.col("game_developed"))
    pub = distinct_ids(F.col("game_published"))
    base = companies.select(
        F.col("id").alias("company_id"), "name",
        F.size(dev).cast("long").alias("developed"),
        F.size(pub).cast("long").alias("published"),
        F.size(F.array_intersect(dev, pub)).cast("long").alias("self_published"),
    )
    published = unfold(companies, "game_published", "game_id", [F.col("id").alias("company_id")])
    known = (
        published.join(games.select(F.col("id").alias("game_id")).distinct(), "game_id", "left_semi")
        .groupBy("company_id").agg(F.count(F.lit(1)).alias("known_published"))
    )
    return base.join(known, "company_id", "left").select(
        "company_id", "name", "developed", "published", "self_published",
        F.coalesce("known_published", F.lit(0)).cast("long").alias("known_published"),
    )


def games_by_country(companies: DataFrame) -> DataFrame:
    """Per company country code: companies and the distinct games they published."""
    per_country = companies.groupBy("country_code").agg(
        F.max("country").alias("country"), F.count(F.lit(1)).alias("companies")
    )
    published = unfold(companies, "game_published", "game_id", ["country_code"])
    games = published.groupBy("country_code").agg(F.count_distinct("game_id").alias("published_games"))
    # NULL country codes form one group, so the join must treat NULL keys as equal.
    joined = per_country.join(games, per_country["country_code"].eqNullSafe(games["country_code"]), "left")
    return joined.select(
        per_country["country_code"], "country", "companies",
        F.coalesce("published_games", F.lit(0)).cast("long").alias("published_games"),
    )


def release_calendar_monthly(games: DataFrame) -> DataFrame:
    """Games released per calendar month, with a running total within the year."""
    dated = games.where(F.col("release_date").isNotNull())
    monthly = dated.groupBy("release_year", F.month("release_date").alias("month")).agg(F.count(F.lit(1)).alias("games"))
    w = Window.partitionBy("release_year").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.withColumn("cumulative_in_year", F.sum("games").over(w))


def game_type_mix_by_year(games: DataFrame) -> DataFrame:
    """Share of each game type among each release year's games."""
    counts = games.groupBy("release_year", "game_type").agg(F.count(F.lit(1)).alias("games"))
    w = Window.partitionBy("release_year")
    return counts.withColumn("share", F.col("games") / F.sum("games").over(w))


def _pairs_of_sets(sets: DataFrame, set_col: str, weight: str, a: str, b: str) -> DataFrame:
    """Unfold sorted id sets into (a, b) pairs with a < b, summing the set weights."""
    s = F.col(set_col)
    pairs = F.flatten(
        F.transform(s, lambda x, i: F.transform(F.slice(s, i + 2, F.size(s)), lambda y: F.struct(x.alias(a), y.alias(b))))
    )
    exploded = sets.select(F.explode(pairs).alias("p"), F.col(weight))
    return exploded.groupBy(F.col(f"p.{a}").alias(a), F.col(f"p.{b}").alias(b)).agg(F.sum(weight).alias(weight))


def platform_pairs(games: DataFrame) -> DataFrame:
    """For each pair of platforms, how many current games list both."""
    sets = games.select(F.array_sort(distinct_ids(F.col("platforms"))).alias("s")).where(F.size("s") >= 2)
    # Games with the same platform set contribute the same pairs: count them once per set.
    per_set = sets.groupBy("s").agg(F.count(F.lit(1)).alias("games"))
    return _pairs_of_sets(per_set, "s", "games", "platform_a", "platform_b")


def genre_similarity(games: DataFrame) -> DataFrame:
    """Jaccard similarity of genres by the sets of current games listing them."""
    sets = games.select(F.array_sort(distinct_ids(F.col("genres"))).alias("s"))
    per_set = sets.where(F.size("s") >= 2).groupBy("s").agg(F.count(F.lit(1)).alias("common"))
    common = _pairs_of_sets(per_set, "s", "common", "genre_a", "genre_b")
    sizes = unfold(games, "genres", "genre", ["id"]).groupBy("genre").agg(F.count(F.lit(1)).alias("n"))
    sa = sizes.select(F.col("genre").alias("genre_a"), F.col("n").alias("na"))
    sb = sizes.select(F.col("genre").alias("genre_b"), F.col("n").alias("nb"))
    out = common.join(sa, "genre_a").join(sb, "genre_b")
    jaccard = F.col("common") / (F.col("na") + F.col("nb") - F.col("common"))
    return out.select("genre_a", "genre_b", "common", jaccard.alias("jaccard"))


def genre_rating_rollup(games: DataFrame) -> DataFrame:
    """Game counts and mean total rating by genre and year, per genre, and overall.

    Level 0 is (genre, year), level 1 is per genre and level 2 counts every game
    with any genre once.
    """
    rows = unfold(games, "genres", "genre_id", ["id", "release_year", "total_rating"])
    rating = F.col("total_rating").cast("double")
    by_year = rows.groupBy("genre_id", "release_year").agg(F.count_distinct("id").alias("games"), F.avg(rating).alias("mean_total_rating"))
    by_genre = rows.groupBy("genre_id").agg(F.count_distinct("id").alias("games"), F.avg(rating).alias("mean_total_rating"))
    with_genre = games.where(F.size(distinct_ids(F.col("genres"))) > 0)
    overall = with_genre.agg(F.count(F.lit(1)).alias("games"), F.avg(rating).alias("mean_total_rating")).where(F.col("games") > 0)
    return (
        by_year.select(F.lit(0).alias("level"), "genre_id", "release_year", "games", "mean_total_rating")
        .unionByName(by_genre.select(F.lit(1).alias("level"), "genre_id", F.lit(None).cast("long").alias("release_year"), "games", "mean_total_rating"))
        .unionByName(overall.select(F.lit(2).alias("level"), F.lit(None).cast("int").alias("genre_id"), F.lit(None).cast("long").alias("release_year"), "games", "mean_total_rating"))
    )


def developer_publisher_pairs(companies: DataFrame) -> DataFrame:
    """(developer, publisher) company pairs that share games developed by one and published by the other."""
    return developer_links(companies).pairs()


def multiplatform_share_by_year(games: DataFrame) -> DataFrame:
    """Per release year, the share of games on two or more distinct platforms."""
    multi = (F.size(distinct_ids(F.col("platforms"))) >= 2).cast("long")
    agg = games.groupBy("release_year").agg(F.count(F.lit(1)).alias("games"), F.sum(multi).alias("multiplatform"))
    return agg.withColumn("share", F.col("multiplatform") / F.col("games"))


def platform_release_window(games: DataFrame) -> DataFrame:
    """Per platform: first and latest release dates and the earliest-released game."""
    rows = unfold(games.where(F.col("release_date").isNotNull()), "platforms", "platform_id", ["id", "release_date"])
    return rows.groupBy("platform_id").agg(
        F.min("release_date").alias("first_release"),
        F.max("release_date").alias("last_release"),
        F.min_by("id", F.struct("release_date", "id")).alias("first_game_id"),
        F.count_distinct("id").alias("games"),
    )


def rating_histogram(games: DataFrame, width: int = 10) -> DataFrame:
    """Current games per ten-point bin of total rating; exactly 100 goes in the last bin."""
    r = F.col("total_rating")
    inside = games.where(r.isNotNull() & (r >= 0) & (r <= 100))
    bin_start = F.least(F.floor(r / width) * width, F.lit(100 - width)).cast("int")
    return inside.groupBy(bin_start.alias("bin_start")).agg(F.count(F.lit(1)).alias("games"))


def publisher_activity_by_year(companies: DataFrame, games: DataFrame) -> DataFrame:
    """Per publishing company and release year: current games published and their mean total rating."""
    pub = unfold(companies, "game_published", "game_id", [F.col("id").alias("company_id")])
    g = games.select(F.col("id").alias("game_id"), "release_year", "total_rating")
    rows = pub.join(g, "game_id")
    return rows.groupBy("company_id", "release_year").agg(
        F.count_distinct("game_id").alias("games"), F.avg(F.col("total_rating").cast("double")).alias("mean_total_rating")
    )


def games_enriched(games: DataFrame, names: dict[str, DataFrame]) -> DataFrame:
    """Current games with genre, platform and engine ids replaced by names, ordered by id.

    ``names`` maps ``genres``, ``platforms`` and ``game_engines`` to (id, name)
    tables with one name per id. Ids without a name and NULL names are left out.
    """
    kinds = (("genres", "genre_names"), ("platforms", "platform_names"), ("game_engines", "engine_names"))
    edges = None
    for col, _ in kinds:
        part = unfold(games, col, "child_id", ["id"]).withColumn("kind", F.lit(col))
        edges = part if edges is None else edges.unionByName(part)
    lookup = None
    for col, _ in kinds:
        part = names[col].select(F.lit(col).alias("kind"), F.col("id").alias("child_id"), "name").where(F.col("name").isNotNull())
        lookup = part if lookup is None else lookup.unionByName(part)
    named = edges.join(lookup, ["kind", "child_id"])
    aggs = [
        F.array_sort(F.collect_list(F.when(F.col("kind") == col, F.struct("child_id", "name")))).alias(out)
        for col, out in kinds
    ]
    per_game = named.groupBy("id").agg(*aggs)
    per_game = per_game.select("id", *[F.transform(out, lambda s: s["name"]).alias(out) for _, out in kinds])
    empty = F.array().cast("array<string>")
    out = games.select("id", "name", "release_date").join(per_game, "id", "left")
    return out.select("id", "name", "release_date", *[F.coalesce(o, empty).alias(o) for _, o in kinds])


def critic_user_agreement(games: DataFrame) -> DataFrame:
    """Per genre, how critics and players rate the games that both have rated, and how their ratings correlate."""
    user, critic = F.col("rating").cast("double").alias("user"), F.col("aggregated_rating").cast("double").alias("critic")
    rows = unfold(games.where("rating IS NOT NULL AND aggregated_rating IS NOT NULL"), "genres", "genre_id", [user, critic])
    varied = (F.min("user") < F.max("user")) & (F.min("critic") < F.max("critic"))
    return rows.groupBy("genre_id").agg(
        F.count(F.lit(1)).alias("games"), F.count_if(F.col("critic") > F.col("user")).alias("critics_higher"),
        F.avg("user").alias("mean_user"), F.avg("critic").alias("mean_critic"),
        F.when(varied, F.corr("user", "critic")).alias("correlation"),
    )


def developer_track_record(companies: DataFrame, games: DataFrame) -> DataFrame:
    """Each company's developed games in release order, with the mean rating of those before."""
    released = games.where("release_date IS NOT NULL").select(F.col("id").alias("game_id"), "release_date", "total_rating")
    rows = unfold(companies, "game_developed", "game_id", [F.col("id").alias("company_id")]).join(released, "game_id")
    order = Window.partitionBy("company_id").orderBy("release_date", "game_id")
    return rows.select(
        "company_id", "game_id", F.row_number().over(order).alias("release_no"), "release_date",
        F.date_diff("release_date", F.lag("release_date").over(order)).alias("days_since_previous"), "total_rating",
        F.avg(F.col("total_rating").cast("double")).over(order.rowsBetween(Window.unboundedPreceding, -1)).alias("earlier_mean"),
    )

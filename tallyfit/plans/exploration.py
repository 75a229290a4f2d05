"""Exploratory queries for profiling the tables and checking data quality before the jobs run."""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfit.functions import vectors
from tallyfit.functions.csv_fields import parse_header, header_position
from tallyfit.functions.numbers import rounded_ratio
from tallyfit.functions.tags import raw_pieces, split_raw_tags
from tallyfit.functions.text import normalize_ascii_text
from tallyfit.jobs.term_matrix import term_matrix
from tallyfit.ml.features import design_matrix, feature_names, filter_valid_rows
from tallyfit.operators import ranking, tags, tfidf
from tallyfit.operators.file_lines import get_file_headers
from tallyfit.operators.vector_stats import summarize_vectors
from tallyfit.plans.inputs import (
    EMBEDDING_DIM,
    POINT_DIM,
    TAGS_COLUMN,
    VOCABULARY_SIZE,
    read_distinct_updates,
    plays,
    read_review_corpus,
)
from tallyfit.sources.csv_files import (
    UNPARSED_COLUMN,
    read_csv,
    read_numeric_csv,
    write_csv,
)
from tallyfit.sources.scratch import new_scratch_path
from tallyfit.sources.tables import (
    read_catalog_table,
    convert_table,
    read_table,
    ensure_min_parallelism,
)

PREVIEW_ROWS = 20
RATINGS = [1, 2, 3, 4, 5]


def artist_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw artist rows through the SQL catalog."""
    return read_catalog_table(spark, data_dir, "artists")


def artists_with_a_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the artist rows whose Last.fm name is neither null nor empty."""
    artists = read_table(spark, data_dir, "artists")
    return artists.filter(F.col("artist_lastfm") != "").select(
        "artist_id", "artist_lastfm"
    )


def names_differing_in_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows where ``artist_mb`` and ``artist_lastfm`` differ only in case."""
    names = read_table(spark, data_dir, "artists").select(
        "artist_id", "artist_mb", "artist_lastfm"
    )
    names_differ = F.col("artist_mb") != F.col("artist_lastfm")
    return names.filter(
        names_differ & (F.lower("artist_mb") == F.lower("artist_lastfm"))
    )


def parsed_play_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw play count with its parsed numeric value."""
    return read_table(spark, data_dir, "artists").select(
        "artist_id", "scrobbles_lastfm", plays().alias("plays")
    )


def play_count_maxima(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lexicographic and numeric maximum play count per Last.fm name, to show where they differ."""
    by_name = read_table(spark, data_dir, "artists").groupBy("artist_lastfm")
    return by_name.agg(
        F.max("scrobbles_lastfm").alias("text_max"), F.max(plays()).alias("numeric_max")
    )


def top_ten_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take the lexicographic maximum play count per Last.fm name and return the top ten by numeric value."""
    return tags.top_entities(
        read_table(spark, data_dir, "artists"), "artist_lastfm", "scrobbles_lastfm", 10
    )


def most_played_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most played catalogue entry per country, breaking ties by name descending."""
    artist_plays = read_table(spark, data_dir, "artists").select(
        "country", "artist_mb", plays().alias("plays")
    )
    return ranking.get_max_row(
        artist_plays, by=["plays", "artist_mb"], groups=["country"]
    )


def tag_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each row's tag string on the delimiter, keeping empty elements."""
    return read_table(spark, data_dir, "artists").select(
        "artist_id", raw_pieces(F.col(TAGS_COLUMN)).alias("pieces")
    )


def artist_tag_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each artist row into one row per normalised tag occurrence."""
    return tags.explode_tags(
        read_table(spark, data_dir, "artists").select("artist_id", TAGS_COLUMN),
        TAGS_COLUMN,
    )


def padded_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each tag spelling has leading or trailing spaces."""
    raw_tags = read_table(spark, data_dir, "artists").select(
        F.explode(split_raw_tags(F.col(TAGS_COLUMN))).alias("piece")
    )
    padded = raw_tags.withColumn("spelling", F.trim("piece")).filter(
        F.col("spelling") != F.col("piece")
    )
    return padded.groupBy("spelling").agg(F.count("*").alias("n_padded"))


def tag_occurrence_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each normalised tag."""
    return tags.count_tags(read_table(spark, data_dir, "artists"), TAGS_COLUMN)


def page_tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tag occurrences per (Last.fm name, play count) pair."""
    return tags.count_tags_per_key(
        read_table(spark, data_dir, "artists"),
        ["artist_lastfm", "scrobbles_lastfm"],
        TAGS_COLUMN,
    )


def artists_under_top_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows with a raw tag that exactly matches one of the top ten normalised tags."""
    return tags.filter_by_top_tags(
        read_table(spark, data_dir, "artists"), TAGS_COLUMN, 10
    ).select("artist_id", "artist_lastfm")


def price_column_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw file's column count, price column position and last column name."""
    header = F.col("header")
    return get_file_headers(read_table(spark, data_dir, "listing_lines")).select(
        "file_id",
        F.size(parse_header(header)).alias("n_columns"),
        header_position(header, "price").alias("price_position"),
        F.element_at(parse_header(header), -1).alias("last_column"),
    )


def priced_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated updates with a non-null price."""
    return read_distinct_updates(spark, data_dir, "listing_id", "price").dropna(
        subset="price"
    )


def shortest_stay_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cost of the minimum stay for each update."""
    updates = read_distinct_updates(spark, data_dir, "price", "minimum_nights")
    cost = F.col("price").cast("double") * F.col("minimum_nights")
    return updates.select(
        "update_id", F.col("minimum_nights").alias("nights"), cost.alias("cost")
    )


def listing_price_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum and maximum price per listing, with the corresponding update IDs."""
    price_update = F.struct("price", "update_id")
    by_listing = priced_updates(spark, data_dir).groupBy("listing_id")
    bounds = by_listing.agg(
        F.min(price_update).alias("low"), F.max(price_update).alias("high")
    )
    fields = [
        F.col(bound)[field].alias(f"{bound}_{field}")
        for bound in ("low", "high")
        for field in ("price", "update_id")
    ]
    return bounds.select("listing_id", *fields)


def host_portfolio_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hosts by their number of distinct listings."""
    updates = read_table(spark, data_dir, "listing_updates").dropna(subset="host_id")
    hosts = (
        updates.groupBy("host_id")
        .agg(F.count_distinct("listing_id").alias("n_listings"))
        .alias("hosts")
    )
    return hosts.groupBy("hosts.n_listings").agg(
        F.count("hosts.host_id").alias("n_hosts")
    )


def district_price_captions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format a one-line price summary for each district."""
    by_district = (
        read_distinct_updates(spark, data_dir, "district", "price")
        .dropna(subset="price")
        .groupBy("district")
    )
    mean = F.rint(F.avg("price") * 100) / 100
    caption = F.format_string(
        "%d prices from %d to %d, mean %.2f",
        F.count("*"),
        F.min("price"),
        F.max("price"),
        mean,
    )
    return by_district.agg(caption.alias("caption"))


def state_power_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each collector's state to a sum, sum of squares and sample variance, for tools that expect those."""
    mean = F.col("mean_price")
    variance = F.col("var_price")
    count = F.col("cnt").cast("double")
    return read_table(spark, data_dir, "price_states").select(
        "state_id",
        (count * mean).alias("sum_price"),
        (count * (variance + mean**2)).alias("sum_squares"),
        F.try_divide(count * variance, count - 1).alias("sample_var"),
    )


def states_copied_to_orc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert ``price_states`` from Parquet to ORC and read it back."""
    orc_path = new_scratch_path(spark, "copy-states")
    convert_table(
        spark,
        f"{data_dir}/price_states.parquet",
        orc_path,
        from_format="parquet",
        to_format="orc",
    )
    return spark.read.orc(orc_path)


def reviews_through_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the reviews through CSV with schema inference. Empty strings are read back as null."""
    reviews = read_table(spark, data_dir, "reviews").select(
        "review_id", "rating", "review"
    )
    csv_path = new_scratch_path(spark, "export-reviews")
    write_csv(ensure_min_parallelism(reviews), csv_path)
    imported = read_csv(spark, csv_path, text_columns=["review"])
    return imported.select(
        *[F.col(field.name).cast(field.dataType) for field in reviews.schema]
    )


def reviews_in_posting_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the reviews by ``posted_at`` ascending, nulls last."""
    reviews = read_table(spark, data_dir, "reviews").select(
        "review_id", "hotel_id", "posted_at"
    )
    return reviews.orderBy(F.asc_nulls_last("posted_at"), "review_id")


def first_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first reviews in arrival (``review_id``) order."""
    return ranking.get_first_rows(
        read_table(spark, data_dir, "reviews"), "review_id", PREVIEW_ROWS
    )


def last_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the last reviews in arrival (``review_id``) order."""
    return ranking.get_last_rows(
        read_table(spark, data_dir, "reviews"), "review_id", PREVIEW_ROWS
    )


def cleaned_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise each review's text, removing the characters that tokenisation ignores."""
    reviews = ensure_min_parallelism(read_table(spark, data_dir, "reviews"))
    return reviews.select(
        "review_id", normalize_ascii_text(F.col("review")).alias("cleaned")
    )


def most_reviewed_hotels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten hotels with the most reviews."""
    return ranking.top_k(
        _count_hotel_reviews(spark, data_dir).drop("n_top"),
        [F.desc("n_reviews"), "hotel_id"],
        10,
    )


def most_praised_hotels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten hotels with the most top ratings, breaking ties by review count descending."""
    return ranking.top_k(
        _count_hotel_reviews(spark, data_dir),
        [F.desc("n_top"), F.desc("n_reviews"), "hotel_id"],
        10,
    )


def top_rating_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each hotel's reviews with the top rating, rounded half up to 7 decimals."""
    share = rounded_ratio(F.col("n_top"), F.col("n_reviews"), 7)
    return _count_hotel_reviews(spark, data_dir).select(
        "hotel_id", share.alias("top_share")
    )


def _count_hotel_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    by_hotel = (
        read_table(spark, data_dir, "reviews")
        .dropna(subset="hotel_id")
        .groupBy("hotel_id")
    )
    return by_hotel.agg(
        F.count_if(F.col("rating") == RATINGS[-1]).alias("n_top"),
        F.count("*").alias("n_reviews"),
    )


def hotel_rating_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each hotel's review counts by rating, filling missing counts with 0."""
    counts = (
        read_table(spark, data_dir, "reviews")
        .groupBy("hotel_id")
        .pivot("rating", RATINGS)
        .count()
    )
    return _format_rating_columns(counts)


def term_scores_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each vocabulary term's ``tf / df`` per rating, to show which ratings it is associated with."""
    corpus = read_review_corpus(spark, data_dir, "rating")
    scores = tfidf.Vocabulary.of(corpus, VOCABULARY_SIZE).score_terms(corpus)
    return _format_rating_columns(
        scores.groupBy("term").pivot("rating", RATINGS).sum("tf_idf")
    )


def _format_rating_columns(pivoted: DataFrame) -> DataFrame:
    column_mapping = {str(rating): f"rated_{rating}" for rating in RATINGS}
    return pivoted.withColumnsRenamed(column_mapping).fillna(
        0, subset=list(column_mapping.values())
    )


def vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reviews containing each vocabulary term per hotel, with the term's overall document frequency."""
    corpus = read_review_corpus(spark, data_dir, "hotel_id")
    scores = tfidf.Vocabulary.of(corpus, VOCABULARY_SIZE).score_terms(corpus)
    return scores.groupBy("hotel_id", "term", "doc_freq").agg(
        F.count("*").alias("n_reviews")
    )


def top_term_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the document-term matrix for the top ten terms by document frequency.

    Columns are named by rank so that the schema is fixed.
    """
    matrix = term_matrix(
        read_review_corpus(spark, data_dir, "review_id"), "review_id", 10
    )
    term_vector = vectors.assemble(matrix.columns[1:])
    return matrix.select(
        "review_id", *[F.get(term_vector, i).alias(f"t{i + 1:02d}") for i in range(10)]
    )


def students_through_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the student test set through CSV, reading the columns back as doubles."""
    csv_path = new_scratch_path(spark, "export-students")
    write_csv(read_table(spark, data_dir, "students_test"), csv_path)
    return read_numeric_csv(spark, csv_path).drop(UNPARSED_COLUMN)


def held_out_design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feature vectors and labels for the student test rows with no missing values."""
    return design_matrix(read_table(spark, data_dir, "students_test"), "row_id")


def assembled_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble feature vectors for the student test set as an ML pipeline would, including unlabelled rows."""
    students = read_table(spark, data_dir, "students_test")
    assembler = VectorAssembler(
        inputCols=feature_names(students, "row_id"),
        outputCol="vector",
        handleInvalid="skip",
    )
    return assembler.transform(students).select(
        "row_id", vector_to_array("vector").alias("features")
    )


def points_with_intercept(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepend the intercept term to each valid point, matching the layout of saved weights."""
    return _read_valid_points(spark, data_dir).select(
        "point_id", vectors.with_intercept(F.col("x")).alias("z")
    )


def site_feature_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the element-wise sum of the valid vectors per site."""
    vector_stats = summarize_vectors(
        _read_valid_points(spark, data_dir), "x", ["site_id"]
    )
    return vector_stats.select("site_id", "pos", "n_rows", "sum_value")


def points_around_midrange(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centre the valid points on the midpoint of their bounding box."""
    points = _read_valid_points(spark, data_dir)
    mins, maxs = (
        F.array(*[agg_fn(F.col("x")[i]) for i in range(POINT_DIM)])
        for agg_fn in (F.min, F.max)
    )
    midpoint = points.agg(vectors.scale(vectors.add(mins, maxs), 0.5)).scalar()
    offset = vectors.subtract(F.col("x"), F.col("middle"))
    return points.withColumn("middle", midpoint).select(
        "point_id", offset.alias("from_middle")
    )


def _read_valid_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_rows(
        read_table(spark, data_dir, "dense_points"), "x", POINT_DIM
    )


def sparse_squared_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the squared L2 norm of each sparse point with finite values, which should be close to 1."""
    values = F.col("vals")
    points = read_table(spark, data_dir, "sparse_points").filter(
        vectors.all_finite(values)
    )
    return points.select(
        "point_id", vectors.dot(values, values).alias("squared_length")
    )


def embedding_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the L2 norm of each valid embedding."""
    embeddings = filter_valid_rows(
        read_table(spark, data_dir, "embeddings"), "embedding", EMBEDDING_DIM
    )
    return embeddings.select("vec_id", vectors.norm(F.col("embedding")).alias("length"))

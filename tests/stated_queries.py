"""All built-in queries that can be expressed in SQL, each paired with its reference SQL."""

from tallyfit.plans import (
    artists,
    artists_sql,
    exploration,
    exploration_sql,
    listing_files,
    listing_files_sql,
    points,
    points_sql,
    prices,
    prices_sql,
    reviews,
    reviews_sql,
    streams,
    streams_sql,
    students,
    students_sql,
)

QUERY_SQL_PAIRS = [
    (listing_files.price_mean_job, listing_files_sql.PRICE_MEAN),
    (listing_files.price_variance_job, listing_files_sql.PRICE_VARIANCE),
    (listing_files.text_files_land_and_copy, listing_files_sql.NUMBERED_LINES),
    (listing_files.file_head_tail, listing_files_sql.FILE_PREVIEWS),
    (listing_files.ragged_price_extract, listing_files_sql.LINE_OUTCOMES),
    (listing_files.listing_csv_ingest, listing_files_sql.TYPED_LISTINGS),
    (listing_files.listing_quarantine_report, listing_files_sql.QUARANTINE_REPORT),
    (listing_files.listing_csv_infer_schema, listing_files_sql.INFERRED_TYPES),
    (listing_files.price_reader_reconcile, listing_files_sql.READER_COMPARISON),
    (listing_files.minimum_stay_moments, listing_files_sql.MINIMUM_STAY_MOMENTS),
    (listing_files.file_prices, listing_files_sql.FILE_PRICES),
    (listing_files.file_sizes, listing_files_sql.FILE_SIZES),
    (prices.merge_mean_states, prices_sql.MERGED_MEANS),
    (prices.merge_variance_states, prices_sql.MERGED_VARIANCES),
    (prices.price_states_running_merge, prices_sql.RUNNING_MARKET_MOMENTS),
    (prices.listing_upsert, prices_sql.ACTIVE_LISTINGS),
    (prices.price_moments_rollup, prices_sql.PRICE_ROLLUP),
    (prices.price_outliers, prices_sql.PRICE_OUTLIERS),
    (prices.feed_price_mean, prices_sql.FEED_PRICE_MEAN),
    (prices.feed_price_variance, prices_sql.FEED_PRICE_VARIANCE),
    (prices.monthly_collector_means, prices_sql.MONTHLY_COLLECTOR_MEANS),
    (prices.merge_state_files, prices_sql.OVERALL_COLLECTOR_VARIANCE),
    (artists.most_played_artist, artists_sql.MOST_PLAYED_ARTIST),
    (artists.most_frequent_tag, artists_sql.MOST_FREQUENT_TAG),
    (artists.top_artists_by_top_tags, artists_sql.TOP_ARTISTS_BY_TOP_TAGS),
    (artists.most_tagged_artists, artists_sql.MOST_TAGGED_ARTISTS),
    (artists.artist_catalog_load, artists_sql.ARTIST_CATALOG),
    (artists.artist_play_chart, artists_sql.PLAY_CHART),
    (artists.tag_counts, artists_sql.TAG_COUNTS),
    (
        artists.top_artists_by_normalized_tags,
        artists_sql.TOP_ARTISTS_BY_NORMALIZED_TAGS,
    ),
    (artists.top_artists_per_tag, artists_sql.TOP_ARTISTS_PER_TAG),
    (artists.top_tags_per_country, artists_sql.TOP_TAGS_PER_COUNTRY),
    (artists.tag_play_moments, artists_sql.TAG_PLAY_MOMENTS),
    (artists.related_tags, artists_sql.RELATED_TAGS),
    (artists.artist_tag_weights, artists_sql.ARTIST_TAG_WEIGHTS),
    (artists.top_ten_tags, artists_sql.TOP_TEN_TAGS),
    (reviews.tfidf_matrix_job, reviews_sql.SCORE_MATRIX),
    (reviews.review_training_csv_job, reviews_sql.TRAINING_ROWS),
    (reviews.tokenize_reviews, reviews_sql.REVIEW_TOKENS),
    (reviews.term_frequency, reviews_sql.TERM_FREQUENCIES),
    (reviews.document_frequency, reviews_sql.DOCUMENT_FREQUENCIES),
    (reviews.tfidf_long, reviews_sql.LONG_FORMAT_SCORES),
    (reviews.tfidf_sparse_vectors, reviews_sql.SPARSE_SCORES),
    (reviews.tfidf_log_unicode, reviews_sql.LOG_TFIDF_SCORES),
    (reviews.hotel_keywords, reviews_sql.HOTEL_KEYWORDS),
    (reviews.review_search, reviews_sql.SEARCH_RESULTS),
    (reviews.term_rating_moments, reviews_sql.TERM_RATING_MOMENTS),
    (reviews.vocabulary_incremental_merge, reviews_sql.TERM_HISTORY),
    (reviews.review_vocabulary, reviews_sql.REVIEW_VOCABULARY),
    (students.cv_regression_job, students_sql.ENSEMBLE_PREDICTIONS),
    (students.assemble_design_matrix, students_sql.DESIGN_MATRIX),
    (students.feature_covariance, students_sql.FEATURE_COVARIANCES),
    (students.align_predictions, students_sql.ALIGNED_SCORES),
    (students.assign_folds, students_sql.FOLD_ASSIGNMENT),
    (students.export_fold_sets, students_sql.FOLD_SETS),
    (students.cross_validate, students_sql.VALIDATION_LOSSES),
    (students.cv_loss_history, students_sql.LOSS_HISTORY),
    (students.cv_out_of_fold_residuals, students_sql.OUT_OF_FOLD_RESIDUALS),
    (students.cv_grid_search, students_sql.GRID_LOSSES),
    (students.cv_learning_curve, students_sql.LEARNING_CURVE),
    (students.fit_gradient_descent, students_sql.FITTED_WEIGHTS),
    (students.fit_standardized, students_sql.STANDARDIZED_WEIGHTS),
    (students.staged_model_round_trip, students_sql.STAGED_PREDICTIONS),
    (students.first_training_set, students_sql.FIRST_TRAINING_SET),
    (students.first_validation_set, students_sql.FIRST_VALIDATION_SET),
    (students.ensemble_predictions, students_sql.ENSEMBLE_PREDICTIONS),
    (students.single_model_predictions, students_sql.SINGLE_MODEL_PREDICTIONS),
    (students.scorer_losses, students_sql.SCORER_LOSSES),
    (points.estimator_fit_job, points_sql.DEFAULT_FIT),
    (points.model_exchange_job, points_sql.EXCHANGED_MODELS),
    (points.model_save_load_score, points_sql.FITTED_PREDICTIONS),
    (points.validate_feature_vectors, points_sql.VALIDATION_STATUS_COUNTS),
    (points.vector_summary, points_sql.EMBEDDING_SUMMARY),
    (points.row_gradients, points_sql.ROW_GRADIENTS),
    (points.model_transform_given_weights, points_sql.FIXED_WEIGHT_PREDICTIONS),
    (points.sql_registered_scorer, points_sql.SITE_PREDICTIONS),
    (points.saved_models_ensemble, points_sql.MODEL_AGREEMENT),
    (points.saved_models_leaderboard, points_sql.MODEL_LEADERBOARD),
    (points.estimator_params_round_trip, points_sql.CONFIG_WEIGHTS),
    (points.fit_until_converged, points_sql.CONVERGED_FIT),
    (points.fit_resume_after_stop, points_sql.WARM_START_WEIGHTS),
    (points.fit_per_site, points_sql.SITE_MODELS),
    (points.fit_dense_wide, points_sql.EMBEDDING_FIT),
    (points.fit_sparse_wide, points_sql.SPARSE_FIT),
    (points.mean_gradient, points_sql.MEAN_GRADIENT),
    (points.current_predictions, points_sql.CURRENT_PREDICTIONS),
    (streams.stream_price_moments, streams_sql.HOST_PRICE_MOMENTS),
    (streams.stream_daily_price_windows, streams_sql.DAILY_PRICE_WINDOWS),
    (streams.stream_current_price_moments, streams_sql.CURRENT_PRICE_MOMENTS),
    (streams.stream_top_tags, streams_sql.TOP_TAGS_WITH_ARTIST),
    (streams.stream_monthly_vocabulary, streams_sql.MONTHLY_VOCABULARY),
    (streams.stream_tfidf_frozen_vocabulary, streams_sql.FROZEN_VOCABULARY_SCORES),
    (streams.stream_model_scoring, streams_sql.SCORED_POINTS),
    (streams.stream_loss_monitor, streams_sql.WEEKLY_LOSSES),
    (streams.stream_regression_refit, streams_sql.MONTHLY_MODELS),
    (exploration.reviews_through_csv, exploration_sql.IMPORTED_REVIEWS),
    (exploration.students_through_csv, exploration_sql.IMPORTED_STUDENTS),
    (exploration.artist_pages, exploration_sql.ARTIST_PAGES),
    (exploration.states_copied_to_orc, exploration_sql.ALL_STATES),
    (exploration.shortest_stay_costs, exploration_sql.MINIMUM_STAY_COSTS),
    (exploration.host_portfolio_sizes, exploration_sql.HOST_PORTFOLIO_SIZES),
    (exploration.artists_with_a_page, exploration_sql.ARTISTS_WITH_PAGE),
    (exploration.priced_updates, exploration_sql.PRICED_UPDATES),
    (exploration.held_out_design_matrix, exploration_sql.HELD_OUT_DESIGN_MATRIX),
    (exploration.assembled_answers, exploration_sql.ASSEMBLED_ANSWERS),
    (exploration.points_with_intercept, exploration_sql.POINTS_WITH_INTERCEPT),
    (exploration.hotel_rating_histograms, exploration_sql.HOTEL_RATING_HISTOGRAMS),
    (exploration.artists_under_top_tags, exploration_sql.ARTISTS_WITH_TOP_TAGS),
    (exploration.vocabulary_coverage, exploration_sql.VOCABULARY_COVERAGE),
    (exploration.most_played_per_country, exploration_sql.MOST_PLAYED_PER_COUNTRY),
    (exploration.tag_occurrence_counts, exploration_sql.TAG_OCCURRENCE_COUNTS),
    (exploration.page_tag_counts, exploration_sql.PAGE_TAG_COUNTS),
    (exploration.play_count_maxima, exploration_sql.PLAY_COUNT_MAXIMA),
    (exploration.term_scores_by_rating, exploration_sql.TERM_SCORES_BY_RATING),
    (exploration.site_feature_sums, exploration_sql.SITE_FEATURE_SUMS),
    (exploration.most_reviewed_hotels, exploration_sql.MOST_REVIEWED_HOTELS),
    (exploration.top_ten_artists, exploration_sql.TOP_TEN_ARTISTS),
    (exploration.most_praised_hotels, exploration_sql.TOP_HOTELS_BY_FIVE_STAR_COUNT),
    (exploration.reviews_in_posting_order, exploration_sql.REVIEWS_IN_POSTING_ORDER),
    (exploration.top_term_columns, exploration_sql.TOP_TERM_COLUMNS),
    (exploration.first_reviews, exploration_sql.FIRST_REVIEWS),
    (exploration.last_reviews, exploration_sql.LAST_REVIEWS),
    (exploration.names_differing_in_case, exploration_sql.NAMES_DIFFERING_IN_CASE),
    (exploration.padded_tags, exploration_sql.PADDED_TAGS),
    (exploration.cleaned_reviews, exploration_sql.CLEANED_REVIEWS),
    (exploration.tag_pieces, exploration_sql.SPLIT_TAGS),
    (exploration.artist_tag_rows, exploration_sql.ARTIST_TAG_ROWS),
    (exploration.price_column_positions, exploration_sql.PRICE_COLUMN_POSITIONS),
    (exploration.parsed_play_counts, exploration_sql.PARSED_PLAY_COUNTS),
    (exploration.listing_price_ranges, exploration_sql.LISTING_PRICE_RANGES),
    (exploration.state_power_sums, exploration_sql.STATE_POWER_SUMS),
    (exploration.top_rating_shares, exploration_sql.TOP_RATING_SHARES),
    (exploration.embedding_lengths, exploration_sql.EMBEDDING_NORMS),
    (exploration.sparse_squared_lengths, exploration_sql.SPARSE_SQUARED_NORMS),
    (exploration.points_around_midrange, exploration_sql.MIDRANGE_CENTRED_POINTS),
    (exploration.district_price_captions, exploration_sql.DISTRICT_PRICE_CAPTIONS),
]

"""How queries report that there was nothing to train on or to score with."""

import logging
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from tallyfit.errors import ModelNotFoundError, NoTrainingRowsError, SingularFitError
from tallyfit.sources.tables import create_local_dataframe

log = logging.getLogger(__name__)

Query = Callable[[SparkSession, str], DataFrame]


def return_empty_if_no_model(schema: str) -> Callable[[Query], Query]:
    """Let a query warn and return no rows if its model can neither be trained nor found."""

    def decorate(query: Query) -> Query:
        @wraps(query)
        def guarded(spark: SparkSession, data_dir: str) -> DataFrame:
            try:
                return query(spark, data_dir)
            except (
                NoTrainingRowsError,
                SingularFitError,
                ModelNotFoundError,
            ) as reason:
                log.warning("%s has no rows: %s", query.__name__, reason)
                return create_local_dataframe(spark, [], schema)

        return guarded

    return decorate

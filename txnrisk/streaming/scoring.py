"""Streaming scoring service that reads JSON requests and writes one response per request."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    current_timestamp,
    explode,
    from_json,
    get,
    lit,
    size,
    struct,
    to_json,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from txnrisk.columns import SCORE
from txnrisk.functions.expressions import evaluate_once
from txnrisk.functions.labels import DEFAULT_THRESHOLD, decision
from txnrisk.models.fitted import Scorer
from txnrisk.sources.files import join
from txnrisk.streaming.runner import start

RESPONSES = "answers"

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unparsed",
}


def parse_payload(
    payload: Column, features: Sequence[str], text_features: Sequence[str] = ()
) -> Column:
    """Parse a payload into a struct of features, or null if it is invalid.

    A valid payload is a single JSON object in which each feature is numeric, null or missing.
    Features in ``text_features`` accept any value and are read as strings.

    Spark's parser ignores anything after the first JSON value. To detect trailing content, the
    payload is parsed as the first element of an array whose second element must be its checksum.
    """
    fields = ", ".join(
        f"`{name}`: {'string' if name in text_features else 'double'}"
        for name in features
    )
    checksum = F.hash(payload)
    sentinel = to_json(struct(checksum.alias(features[0])))
    wrapped = concat(lit('{"objects":['), payload, lit(","), sentinel, lit("]}"))
    parsed = from_json(
        wrapped, f"objects array<struct<{fields}>>, unparsed string", _STRICT_JSON
    )

    def extract_single_object(parsed: Column) -> Column:
        objects = parsed["objects"]
        parsed_checksum = get(objects, 1)[features[0]].try_cast("double")
        is_single_object = (size(objects) == 2) & (parsed_checksum == checksum)
        return when(parsed["unparsed"].isNull() & is_single_object, get(objects, 0))

    return evaluate_once(parsed, extract_single_object)


def score_requests(
    requests: DataFrame, model: Scorer, remember: str | None = None
) -> DataFrame:
    """Score batch or streaming requests. Invalid payloads get a null ``score``.

    Requests are deduplicated on ``request_id``. By default, a stream keeps every ID in state and
    drops redeliveries however late they arrive. Setting ``remember`` to a duration such as '7 days'
    bounds the state: IDs expire after about twice that duration, and later redeliveries get another
    response. Retention is measured from first arrival rather than event time, so no request is
    dropped as late data.
    """
    payload = parse_payload(col("payload"), model.features, model.text_features)
    features = explode(array(payload))
    parsed = requests.select("request_id", features.alias("_features")).select(
        "request_id", col("_features").isNotNull().alias("_is_valid"), "_features.*"
    )
    score = when(col("_is_valid"), col(SCORE)).alias(SCORE)
    scored = model.score(parsed).select("request_id", score)
    scored = scored.mapInArrow(_deduplicate_before_shuffle, scored.schema)
    if not (remember and requests.isStreaming):
        return scored.dropDuplicates(["request_id"])
    watermarked = scored.withColumn("_arrived", current_timestamp()).withWatermark(
        "_arrived", remember
    )
    return watermarked.dropDuplicatesWithinWatermark(["request_id"]).drop("_arrived")


def start_scoring(
    requests: DataFrame,
    folder: str,
    model: Scorer,
    cut: float = DEFAULT_THRESHOLD,
    interval: str | None = None,
    remember: str | None = None,
) -> StreamingQuery:
    """Write exactly one response per ``request_id``, using any fitted model or pipeline.

    Spark's Parquet file sink commits a batch's files to its log only once they are complete, so an
    interruption never loses or duplicates responses. ``remember`` bounds the state as described in
    ``score_requests``; it cannot be enabled or disabled after the stream's first run.
    """
    responses = score_requests(requests, model, remember).select(
        "request_id",
        when(col(SCORE).isNull(), "invalid").otherwise("scored").alias("status"),
        SCORE,
        decision(SCORE, cut).alias("decision"),
    )
    writer = responses.writeStream.format("parquet").option(
        "path", join(folder, RESPONSES)
    )
    return start(requests.sparkSession, writer, folder, interval)


def read_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Read the responses from all committed batches."""
    return spark.read.parquet(join(folder, RESPONSES))


def _deduplicate_before_shuffle(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch, since a stream would otherwise shuffle every duplicate."""
    for batch in batches:
        grouped = pa.table(batch).group_by(batch.schema.names, use_threads=False)
        yield from grouped.aggregate([]).to_batches()

"""Validate the hosts, accounts, addresses, domains and files mentioned in model responses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triage_prep.operators.joins import join_lookup, prefilter
from triage_prep.schemas import MESSAGE
from triage_prep.sources.requests import with_prompts
from triage_prep.workspace import checkpoint

# A run of letters, digits, dots and hyphens, excluding leading and trailing dots and hyphens.
_WORD = r"[A-Za-z0-9](?:[A-Za-z0-9.-]*[A-Za-z0-9])?"
# A numbered host or account, an IPv4 address, or a name with a suffix like a TLD or file extension.
_INDICATOR = r"(?i)\A(?:(?:host|user)-\d+|\d+(?:\.\d+){3}|.*\.[a-z]{2,}+)\z"


def extract_indicators(text: Column) -> Column:
    """Extract the distinct, lowercased indicators from the words in ``text``."""
    matches = F.filter(
        F.regexp_extract_all(text, F.lit(_WORD), 0), lambda w: w.rlike(_INDICATOR)
    )
    return F.array_distinct(F.transform(matches, F.lower))


def check_indicators(
    responses: DataFrame, requests: DataFrame, events: DataFrame
) -> DataFrame:
    """Check each live response's indicators against its prompt and count the matching events.

    An indicator found in neither is flagged ``unsupported``: the model may have hallucinated it.
    """

    def explode_indicators(text: Column) -> Column:
        return F.explode(extract_indicators(text)).alias("indicator")

    live_responses = responses.where(F.col("request_id").isNotNull())
    response_indicators = live_responses.select(
        "response_id", "request_id", "model", explode_indicators(F.col("response"))
    )
    response_indicators = checkpoint(response_indicators.distinct())

    prompts = with_prompts(
        prefilter(requests, response_indicators.select("request_id"))
    )
    prompt_indicators = prompts.select(
        "request_id", explode_indicators(F.col("prompt"))
    ).distinct()
    prompt_indicators = prompt_indicators.withColumn("in_prompt", F.lit(True))

    # The event log is far larger than the responses, so prefilter its indicators before shuffling.
    event_indicators = events.select(
        "event_id", explode_indicators(F.concat_ws(" ", MESSAGE, "src_ip", "dst_ip"))
    )
    grouped_candidates = prefilter(
        event_indicators, response_indicators.select("indicator")
    ).groupBy("indicator")
    event_counts = grouped_candidates.agg(
        F.count_distinct("event_id").alias("logged_events")
    )

    checked = join_lookup(
        response_indicators, prompt_indicators, ["request_id", "indicator"], "left"
    )
    checked = join_lookup(checked, event_counts, ["indicator"], "left")
    is_unsupported = ~F.col("in_prompt") & (F.col("logged_events") == 0)
    return (
        checked.fillna({"in_prompt": False, "logged_events": 0})
        .select("response_id", "indicator", "model", "in_prompt", "logged_events")
        .withColumn("unsupported", is_unsupported)
    )

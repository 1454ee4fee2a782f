"""Physical plan properties: pruning, a single parse per message, no Python in the hot path."""

from landfall.plans import contact_landing, multiplexed


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_landing_parses_once_without_python(spark, smallest):
    rules = contact_landing.contact_rules(spark, smallest)
    for df in (contact_landing.landed_contacts(spark, smallest, rules), contact_landing.contact_rejects_of(spark, smallest)):
        text = plan_text(df)
        assert text.count("parseJson") == 1
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_registry_streams_are_broadcast(spark, smallest):
    text = plan_text(multiplexed.mux_registry_version_asof(spark, smallest))
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text

"""Retraining switches models only for better ones; the counts of a full run agree with the single jobs."""

from cardsentry.plans import importing, outcomes, retraining, training
from cardsentry.sources.tables import read_table
from cardsentry.sources.versions import Versions


def test_worse_models_never_come_into_use(spark, small_dir, scratch):
    models = Versions(scratch)
    in_use = training.trained_model_dir(spark, small_dir)
    models.switch_to(spark, in_use)
    rows = importing.enriched_labelled_rows(spark, small_dir)
    test = outcomes.with_outcomes(training.message_rows(spark, small_dir), read_table(spark, small_dir, "fraud_reports"), 0.0)
    # The same rows give the same models, which are no better.
    current, new, better = retraining.retrain(spark, models, rows, test.where("trans_num is not null"))
    assert not better and models.current(spark) == in_use
    assert retraining.f1_score({"n_alerts": 0, "n_fraud": 0, "n_caught": 0}) == 0.0

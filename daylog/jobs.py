"""Named jobs over a folder of tables: each takes (spark, tables_dir).

``tables_dir`` holds ``notes.parquet`` and, where a job needs them,
``members.parquet``, ``uploads.parquet`` and ``extra_terms.parquet``. Each
job composes the operators of this package into one Spark plan over the
whole tables and returns a DataFrame without running it, except for the
jobs whose purpose is to write a table or run a stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daylog.operators import approx as A
from daylog.operators import daily as D
from daylog.operators import extract as X
from daylog.operators import insights as I
from daylog.operators import intents as IN
from daylog.operators import model as M
from daylog.operators import personal as PM
from daylog.operators import profiles as P
from daylog.operators import quality as Q
from daylog.operators import terms as TM
from daylog.plans import history as H
from daylog.plans import training as T
from daylog.plans.tables import written
from daylog.sources import notes_log as N
from daylog.session import checkpoint_root, new_work_dir
from daylog.sources import csv_files as C
from daylog.sources import uploads as U
from daylog.streaming import notes as S
from daylog.streaming import uploads as SU
from daylog.sources.tables import dealt_by, read_extra_terms, read_members, read_notes, read_uploads, spread_scan


def _log_for_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The notes log for jobs that run the text rules on log rows directly."""
    return read_notes(spark, tables_dir, spread=True)


def _features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.daily_features(_log_for_text(spark, tables_dir))


def _daily_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.daily_values(_log_for_text(spark, tables_dir))


def _note_metrics(spark: SparkSession, tables_dir: str, **rules) -> DataFrame:
    metrics = X.current_note_metrics(_log_for_text(spark, tables_dir), **rules)
    return metrics.select("note_id", "user_id", "entry_date", *X.METRIC_NAMES)


def _current(spark: SparkSession, tables_dir: str) -> DataFrame:
    return N.merge_note_revisions(read_notes(spark, tables_dir))


# --- notes log -------------------------------------------------------------


def merge_note_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the table of current notes and returns it."""
    return written(_current(spark, tables_dir), f"{new_work_dir(spark, 'current_notes')}/notes")


def prepare_notes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return N.prepare_notes(_current(spark, tables_dir))


def fill_entry_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return N.fill_entry_dates(read_notes(spark, tables_dir), read_members(spark, tables_dir))


# --- text and extraction ---------------------------------------------------


def normalize_notes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.normalize_notes(_current(spark, tables_dir))


def extract_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _note_metrics(spark, tables_dir)


def extract_metrics_as_coded(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _note_metrics(spark, tables_dir, keep_marks=False)


def extract_sleep_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.current_metric(_log_for_text(spark, tables_dir), "sleep_hours")


def extract_steps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.current_metric(_log_for_text(spark, tables_dir), "steps")


def extract_exercise_min(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.current_metric(_log_for_text(spark, tables_dir), "exercise_min")


def extract_coffee_cups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.current_metric(_log_for_text(spark, tables_dir), "coffee_cups")


def extract_water_ml(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.current_metric(_log_for_text(spark, tables_dir), "water_ml")


def extract_screen_time_min(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.current_metric(_log_for_text(spark, tables_dir), "screen_time_min")


def extract_alcohol_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.current_metric(_log_for_text(spark, tables_dir), "alcohol_units")


def extract_junk_food(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.current_metric(_log_for_text(spark, tables_dir), "junk_food")


# --- daily table -----------------------------------------------------------


def daily_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.daily_rollup(X.current_note_metrics(_log_for_text(spark, tables_dir)))


def fill_daily_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _daily_values(spark, tables_dir)


def rolling_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.rolling_means(_daily_values(spark, tables_dir))


def rolling_deltas(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.rolling_deltas(_daily_values(spark, tables_dir))


def exercise_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.exercise_flag(_daily_values(spark, tables_dir))


def exercise_streak(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.exercise_streak(_daily_values(spark, tables_dir))


def sleep_deficit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.sleep_deficit(_daily_values(spark, tables_dir))


def weekend_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.weekend_flag(_daily_values(spark, tables_dir))


def daily_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the daily feature table and returns it."""
    return written(_features(spark, tables_dir), f"{new_work_dir(spark, 'daily_features')}/features")


def calendar_window_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.calendar_window_features(_daily_values(spark, tables_dir))


def recent_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.recent_days(_features(spark, tables_dir), 7)


# --- insights --------------------------------------------------------------


def insight_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.insight_digest(_features(spark, tables_dir))


def insight_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.insight_history(_features(spark, tables_dir))


def rule_fire_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.rule_fire_rates(I.insight_digest(_features(spark, tables_dir)))


def highlight_exercise_streak(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.highlight_exercise_streak(_features(spark, tables_dir))


def highlight_good_sleep(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.highlight_good_sleep(_features(spark, tables_dir))


def highlight_low_caffeine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.highlight_low_caffeine(_features(spark, tables_dir))


def warn_short_sleep(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.warn_short_sleep(_features(spark, tables_dir))


def warn_low_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.warn_low_activity(_features(spark, tables_dir))


def warn_caffeine_spike(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.warn_caffeine_spike(_features(spark, tables_dir))


def warn_low_water(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.warn_low_water(_features(spark, tables_dir))


def tip_sleep_more(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.tip_sleep_more(_features(spark, tables_dir))


def tip_walk_more(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.tip_walk_more(_features(spark, tables_dir))


def tip_exercise_more(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.tip_exercise_more(_features(spark, tables_dir))


def tip_drink_more(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.tip_drink_more(_features(spark, tables_dir))


# --- audits of the log and the rules ----------------------------------------


def duplicate_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.duplicate_deliveries(read_notes(spark, tables_dir))


def near_duplicate_notes(spark: SparkSession, tables_dir: str) -> DataFrame:
    log = read_notes(spark, tables_dir)
    groups = written(Q.repeated_note_groups(log), f"{new_work_dir(spark, 'repeated_notes')}/groups")
    return Q.near_duplicate_notes(groups, log)


def late_notes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.late_notes(Q.current_ids(read_notes(spark, tables_dir)))


def notes_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.notes_quality_report(read_notes(spark, tables_dir))


def extraction_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.extraction_coverage(_log_for_text(spark, tables_dir))


def unparsed_notes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.unparsed_notes(_current(spark, tables_dir))


def orphan_notes(spark: SparkSession, tables_dir: str) -> DataFrame:
    log = read_notes(spark, tables_dir)
    return Q.orphan_notes(Q.current_ids(log), read_members(spark, tables_dir), authors=log)


def revision_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.revision_activity(read_notes(spark, tables_dir))


def implausible_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.implausible_values(_note_metrics(spark, tables_dir))


def logging_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.logging_gaps(D.daily_rollup(X.current_note_metrics(_log_for_text(spark, tables_dir))))


# --- profiles --------------------------------------------------------------


def weekly_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.weekly_rollup(_daily_values(spark, tables_dir))


def weekday_weekend_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.weekday_weekend_profile(_features(spark, tables_dir))


def language_daily_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.language_daily_means(_features(spark, tables_dir), read_members(spark, tables_dir))


def user_baselines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.user_baselines(_features(spark, tables_dir))


def metric_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.metric_anomalies(_features(spark, tables_dir))


def streak_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.streak_leaderboard(_features(spark, tables_dir))


def longest_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.longest_streaks(_features(spark, tables_dir))


def signup_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    notes = Q.current_ids(read_notes(spark, tables_dir)).where("entry_date is not null")
    return P.signup_retention(read_members(spark, tables_dir), notes.withColumnRenamed("entry_date", "date"))


# --- sketches and samples ----------------------------------------------------


def approx_daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.approx_daily_active_users(Q.current_ids(read_notes(spark, tables_dir)))


def approx_sleep_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.approx_sleep_quantiles(_features(spark, tables_dir))


def approx_top_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.approx_top_terms(_current(spark, tables_dir))


def sampled_note_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.sampled_note_audit(read_notes(spark, tables_dir))


# --- models ----------------------------------------------------------------


def _labelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.labelled_features(_log_for_text(spark, tables_dir))


def _stored_labelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The labelled features as a stored table, for jobs that read them more than once."""
    return written(_labelled(spark, tables_dir), f"{new_work_dir(spark, 'labelled_features')}/features")


def daily_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.daily_labels(N.prepare_notes(_current(spark, tables_dir)))


def training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.training_set(_labelled(spark, tables_dir), "wellbeing")


def split_train_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.split_train_test(M.training_set(_labelled(spark, tables_dir), "wellbeing"))


def choose_task(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.choose_task(M.training_set(_labelled(spark, tables_dir), "wellbeing"), "wellbeing")


def encode_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.encode_labels(M.training_set(_labelled(spark, tables_dir), "wellbeing"), "wellbeing")


def label_metric_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.label_metric_correlation(M.training_set(_labelled(spark, tables_dir), "wellbeing"))


def fit_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.fit_regression_table(_labelled(spark, tables_dir))


def top_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.top_features(T.fit_regression_table(_labelled(spark, tables_dir)), 10)


def score_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.score_predictions(_stored_labelled(spark, tables_dir), "wellbeing")


def fit_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.fit_classifier(_stored_labelled(spark, tables_dir), "mood")


def train_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.train_baseline(_stored_labelled(spark, tables_dir), "wellbeing")


def predict_wellbeing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.predict_wellbeing(_stored_labelled(spark, tables_dir))


def next_day_wellbeing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.next_day_wellbeing(_stored_labelled(spark, tables_dir))


def personal_wellbeing_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PM.personal_wellbeing_models(_labelled(spark, tables_dir))


def classify_note_intents(spark: SparkSession, tables_dir: str) -> DataFrame:
    log = read_notes(spark, tables_dir)
    clauses = IN.note_clauses(N.merge_note_revisions(dealt_by(log, "note_id", log.count())))
    return IN.classify_note_intents(written(clauses, f"{new_work_dir(spark, 'note_intents')}/clauses"))


# --- uploads ---------------------------------------------------------------


def import_csv_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores the accepted records and, beside them, the rejected ones; returns the accepted."""
    out = new_work_dir(spark, "import_csv_uploads")
    SU.store_uploads(spread_scan(read_uploads(spark, tables_dir)), out, 0)
    return SU.imported_rows(spark, out)


def upload_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return U.upload_rejects(spread_scan(read_uploads(spark, tables_dir)))


def features_with_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the feature table over diary and uploads and returns it."""
    features = H.features_with_uploads(_log_for_text(spark, tables_dir), spread_scan(read_uploads(spark, tables_dir)))
    return written(features, f"{new_work_dir(spark, 'features_with_uploads')}/features")


# --- streams, exports and stored tables ----------------------------------------


# A stream job keeps its progress and its tables in `work_dir`. Given the folder of an
# earlier run, it goes on where that one stopped; by default it starts in a new folder.


def _stream(spark: SparkSession, tables_dir: str, work_dir: str | None, *outputs: str) -> S.StreamPaths:
    paths = S.StreamPaths(work_dir or new_work_dir(spark, "notes_stream"))
    S.run_notes_stream(spark, tables_dir, paths, outputs, file_pattern="notes.parquet")
    return paths


def stream_note_ingest(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    return S.current_from_state(spark, _stream(spark, tables_dir, work_dir).note_state)


def stream_daily_rollup(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    return S.read_output(spark, _stream(spark, tables_dir, work_dir, "rollup").rollup, D.DAILY_COLUMNS)


def stream_feature_refresh(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    return S.read_output(spark, _stream(spark, tables_dir, work_dir, "features").features, D.FEATURE_COLUMNS)


def stream_short_sleep_alerts(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    paths = _stream(spark, tables_dir, work_dir, "alerts")
    return S.read_output(spark, paths.alerts, ("user_id", "date", "prev_date", "sleep_hours", "prev_sleep_hours"))


def watermarked_daily_rollup(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    out = work_dir or new_work_dir(spark, "watermarked_daily_rollup")
    return S.run_watermarked_rollup(spark, tables_dir, out, file_pattern="notes.parquet")


def stream_upload_import(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    out = work_dir or new_work_dir(spark, "stream_upload_import")
    SU.run_upload_import(spark, tables_dir, out, file_pattern="uploads.parquet")
    return SU.imported_rows(spark, out)


def export_features_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = f"{checkpoint_root(spark)}/daylog/exports/daily_features_csv"
    C.export_features_csv(_features(spark, tables_dir), path)
    return C.read_features_csv(spark, path)


# --- rules extended by configuration -------------------------------------------


def extract_with_extra_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    rules = X.rules_with_extra_terms(read_extra_terms(spark, tables_dir))
    return _note_metrics(spark, tables_dir, rules=rules)


def candidate_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    rules = X.rules_with_extra_terms(read_extra_terms(spark, tables_dir))
    return TM.candidate_terms(_current(spark, tables_dir), rules)


def extra_term_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TM.extra_term_effects(_log_for_text(spark, tables_dir), read_extra_terms(spark, tables_dir))


# --- added reports -------------------------------------------------------------


def new_insights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.new_insights(I.insight_history(_features(spark, tables_dir)))


def weekly_mood_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.weekly_mood_mix(M.daily_labels(N.prepare_notes(_current(spark, tables_dir))))

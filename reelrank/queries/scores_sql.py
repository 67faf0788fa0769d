"""DuckDB SQL equivalents of the queries in `reelrank.queries.scores`."""

from reelrank.queries.candidates_sql import DOT_PRODUCT
from reelrank.queries.preparation_sql import AGE_BAND, PREPARE_RETRIEVAL_DATA
from reelrank.queries.towers_sql import SCORE_PAIRS


def grouped_auc_sql(group_keys: str, relation: str, score_col: str = "score") -> str:
    """Return SQL for class counts and AUC per group, using the mean ranks of the positives."""
    return f"""
    select {group_keys}, count(*) filter (label > 0) as positives,
           count(*) filter (label = 0) as negatives,
           (sum(mean_rank) filter (label > 0) - positives * (positives + 1) / 2)
               / nullif(positives * negatives, 0) as auc
    from (select *, rank() over (partition by {group_keys} order by {score_col})
                    + (count(*) over (partition by {group_keys}, {score_col}) - 1) / 2 as mean_rank
          from {relation})
    group by {group_keys}"""


def _grouped_metrics_sql(group_keys: str, relation: str) -> str:
    clipped_score = "least(greatest(score, 1e-7), 1 - 1e-7)"
    return f"""
    select {group_keys}, positives + negatives as example_count, auc, precision, recall, accuracy,
           log_loss
    from ({grouped_auc_sql(group_keys, relation)}) join (
        select {group_keys}, avg(label) filter (score > 0.5) as precision,
               avg((score > 0.5)::int) filter (label = 1) as recall,
               avg(((score > 0.5)::int = label)::int) as accuracy,
               avg(-ln(if(label = 1, {clipped_score}, 1 - {clipped_score}))) as log_loss
        from {relation} group by {group_keys}) using ({group_keys})"""


def _slices_sql(relation: str) -> str:
    return f"""(select * from (
        select 'overall' as slice_column, 'all' as slice_value, * from {relation}
        union all select 'gender', gender, * from {relation}
        union all select 'occupation', occupation, * from {relation}
        union all select 'age', {AGE_BAND}::varchar, * from {relation}
        union all select 'genres', unnest(string_split(genres, '|')), * from {relation})
    where slice_value is not null)"""


SCORED_VIEWS = f"""
scored as materialized (
    select e.*, {DOT_PRODUCT} as dot, 1 / (1 + exp(-5 * dot)) as score, 'baseline' as model
    from ({PREPARE_RETRIEVAL_DATA}) e
    left join user_vectors u using (user_id) left join movie_vectors m using (movie_id)),
validation as (select * from scored where split = 'val' and score is not null)"""

ROC_AUC = f"with {SCORED_VIEWS} {grouped_auc_sql('split', '(from scored where dot is not null)', 'dot')}"

CLASSIFICATION_METRICS = f"""
with {SCORED_VIEWS}
select coalesce(example_count, 0) as example_count, auc, precision, recall, accuracy, log_loss
from (select 'baseline' as model) left join ({_grouped_metrics_sql("model", "validation")}) using (model)"""

CONFUSION_BY_THRESHOLD = f"""
with {SCORED_VIEWS}
select threshold_no, threshold,
       count(*) filter (score > threshold and label = 1) as tp,
       count(*) filter (score > threshold and label = 0) as fp,
       count(*) filter (score <= threshold and label = 0) as tn,
       count(*) filter (score <= threshold and label = 1) as fn,
       tp / nullif(tp + fp, 0) as precision, tp / nullif(tp + fn, 0) as recall,
       2 * tp / nullif(2 * tp + fp + fn, 0) as f1
from (select n::int as threshold_no, n / 1000 as threshold from range(1001) t(n))
left join validation on true
group by threshold_no, threshold"""

CALIBRATION_BINS = f"""
with {SCORED_VIEWS}
select n::int as bin_no, count(score) as example_count, avg(score) as mean_score,
       avg(label) as mean_label
from range(20) t(n) left join validation on n = least(floor(20 * score), 19)
group by n"""

SLICED_METRICS = f"""
with {SCORED_VIEWS}
select * exclude (log_loss)
from ({_grouped_metrics_sql("slice_column, slice_value", _slices_sql("validation"))})"""

_MODEL_COMPARISON_VIEWS = f"""{SCORED_VIEWS},
contest as materialized (
    select * from validation
    union all
    select v.* replace (round(p.score, 9) as score, 'current' as model)
    from validation v join ({SCORE_PAIRS}) p using (user_id, movie_id))"""

_METRIC_NAMES = ["auc", "precision", "recall", "accuracy", "log_loss"]

COMPARE_TO_BASELINE = f"""
with {_MODEL_COMPARISON_VIEWS}
select metric, max(v) filter (model = 'current') as current_value,
       max(v) filter (model = 'baseline') as baseline_value,
       current_value - baseline_value as delta, (select count(*) from validation) as example_count
from (select unnest({_METRIC_NAMES}) as metric)
left join (select model, unnest({_METRIC_NAMES}) as metric,
                  unnest([{", ".join(_METRIC_NAMES)}]) as v
           from ({_grouped_metrics_sql("model", "contest")})) using (metric)
group by metric"""

SLICED_BASELINE_COMPARISON = f"""
with {_MODEL_COMPARISON_VIEWS}
select slice_column, slice_value, metric, max(v) filter (model = 'current') as current_value,
       max(v) filter (model = 'baseline') as baseline_value,
       current_value - baseline_value as delta, max(example_count) as example_count
from (select *, unnest({_METRIC_NAMES}) as metric, unnest([{", ".join(_METRIC_NAMES)}]) as v
      from ({_grouped_metrics_sql("slice_column, slice_value, model", _slices_sql("contest"))}))
group by slice_column, slice_value, metric"""

RETRIEVAL_GATE = f"""
with {_MODEL_COMPARISON_VIEWS},
measured as ({_grouped_metrics_sql("slice_column, slice_value, model", _slices_sql("contest"))}),
rules as (
    select *, coalesce(metric_value >= lower_bound - 1e-9, false) as passed from (
        select slice_column, slice_value, unnest(['auc', 'precision', 'auc_diff']) as rule_name,
               unnest([c.auc, c.precision, c.auc - b.auc]) as metric_value,
               unnest([0.6, 0.6, 0])::double as lower_bound
        from measured c join measured b using (slice_column, slice_value)
        where c.model = 'current' and b.model = 'baseline'))
select *, count(*) filter (not passed) over (partition by rule_name) as failed_slices,
       (select bool_and(passed) from rules where slice_column = 'overall') as approved
from rules"""

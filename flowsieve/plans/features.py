"""Queries on the encoding, distribution and drift of the classifier's features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowsieve.functions.flows import is_complete
from flowsieve.jobs.training import refresh_label_dictionary
from flowsieve.model.split import with_split
from flowsieve.operators import categories, profiles
from flowsieve.operators.messages import clean, scorable
from flowsieve.plans import common_sql as sql
from flowsieve.plans.common import read_decoded_messages
from flowsieve.schemas import CATEGORICAL_FEATURES, MESSAGE_ID, NUMERIC_FEATURES
from flowsieve.session import new_workspace_path
from flowsieve.sources.inputs import read_table

_NUMERIC_FEATURE_CASTS = sql.comma_join(f"{name}::DOUBLE" for name in NUMERIC_FEATURES)
_FEATURE_VALUES = f"unnest({list(NUMERIC_FEATURES)}) AS feature_name, unnest([{_NUMERIC_FEATURE_CASTS}]) AS x"


def category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the training set's protocols, services and states by descending frequency."""
    return categories.index_categories(read_table(spark, data_dir, "labeled_flows"))


CATEGORY_INDEX_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name,
           (row_number() OVER (ORDER BY count(*) DESC, {name}) - 1)::INT AS category_index,
           {name} AS category, count(*) AS flows
    FROM labeled_flows WHERE {name} IS NOT NULL GROUP BY {name}
    UNION ALL
    SELECT '{name}', count(DISTINCT {name})::INT, NULL, count(*) - count({name}) FROM labeled_flows
    """ for name in CATEGORICAL_FEATURES)


def label_dictionary_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the label dictionary from the training set and compare its indices with the deployed ones."""
    return refresh_label_dictionary(
        read_table(spark, data_dir, "labeled_flows"),
        deployed=read_table(spark, data_dir, "label_map"),
        labels_path=f"{new_workspace_path(spark)}/labels.json",
    )


LABEL_DICTIONARY_REFRESH_SQL = """
    WITH counted AS (
        SELECT attack_cat AS threat_label, count(*) AS n,
               row_number() OVER (ORDER BY n DESC, attack_cat) - 1 AS new_index
        FROM labeled_flows WHERE attack_cat IS NOT NULL GROUP BY attack_cat)
    SELECT threat_label, coalesce(n, 0) AS flows, label_index AS old_index, new_index,
           CASE WHEN label_index IS NULL THEN 'added' WHEN new_index IS NULL THEN 'dropped'
                WHEN label_index = new_index THEN 'same' ELSE 'moved' END AS status
    FROM counted FULL JOIN label_map USING (threat_label)
"""


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each scorable message as a 42-element feature vector, using the training category indices."""
    flows = scorable(read_decoded_messages(spark, data_dir))
    encoded = categories.with_feature_array(
        flows, read_table(spark, data_dir, "labeled_flows")
    )
    return encoded.select(*MESSAGE_ID, "log_id", "features")


_CATEGORY_INDICES = sql.comma_join(
    f"""(SELECT min(category_index) FROM numbering
         WHERE column_name = '{name}' AND (category = {name} OR category IS NULL))"""
    for name in CATEGORICAL_FEATURES
)
FEATURE_VECTORS_SQL = f"""
    WITH {sql.DECODED_CTE}, numbering AS ({CATEGORY_INDEX_SQL})
    SELECT msg_partition, msg_offset, log_id, [{_NUMERIC_FEATURE_CASTS}, {_CATEGORY_INDICES}] AS features
    FROM cleaned WHERE scorable
"""


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each labeled flow to the training or test split, roughly 80/20."""
    return with_split(read_table(spark, data_dir, "labeled_flows"))


def attack_feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics and missing-value counts per traffic category and numeric feature."""
    return profiles.feature_profile(read_table(spark, data_dir, "labeled_flows"))


ATTACK_FEATURE_PROFILE_SQL = f"""
    SELECT attack_cat, feature_name, count(v) AS present, count(*) - count(v) AS missing,
           min(v) AS min_value, max(v) AS max_value, avg(v) AS mean_value,
           stddev_samp(v) AS stddev_value
    FROM (SELECT *, if(isfinite(x), x, NULL) AS v
          FROM (SELECT attack_cat, {_FEATURE_VALUES} FROM labeled_flows))
    GROUP BY ALL
"""


def unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find protocols, services, states and attack categories in live traffic that were not seen in training."""
    columns = [*CATEGORICAL_FEATURES, "attack_cat"]
    live_flows = clean(read_decoded_messages(spark, data_dir, columns))
    return categories.find_unseen_values(
        live_flows, read_table(spark, data_dir, "labeled_flows"), columns
    )


UNSEEN_CATEGORIES_SQL = f"WITH {sql.DECODED_CTE}" + " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, {name} AS category, count(*) AS messages,
           min(ingestion_time) AS first_seen, max(ingestion_time) AS last_seen
    FROM cleaned ANTI JOIN labeled_flows USING ({name}) GROUP BY {name}
    """ for name in (*CATEGORICAL_FEATURES, "attack_cat"))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each numeric feature's population stability index (PSI) between training and live traffic."""
    baseline_flows = read_table(spark, data_dir, "labeled_flows").filter(is_complete())
    live_flows = scorable(
        read_decoded_messages(spark, data_dir, ["proto", *NUMERIC_FEATURES])
    )
    return profiles.population_stability_index(baseline_flows, live_flows)


FEATURE_DRIFT_SQL = f"""
    WITH {sql.DECODED_CTE},
    sides AS (
        SELECT false AS live, {_FEATURE_VALUES} FROM labeled_flows WHERE {sql.IS_COMPLETE}
        UNION ALL SELECT true, {_FEATURE_VALUES} FROM cleaned WHERE scorable),
    features AS (
        SELECT feature_name, baseline_rows, live_rows,
               list_distinct([ascending[(k * baseline_rows + 9) // 10] FOR k IN range(1, 10)]) AS cuts,
               (len(cuts) + 1)::INT AS bins
        FROM (SELECT feature_name, list(x ORDER BY x) FILTER (NOT live) AS ascending,
                     count(*) FILTER (NOT live) AS baseline_rows, count(*) FILTER (live) AS live_rows
              FROM sides GROUP BY ALL HAVING baseline_rows > 0 AND live_rows > 0)),
    binned AS (
        SELECT feature_name, live, len([cut FOR cut IN cuts IF cut < x]) AS bin
        FROM sides JOIN features USING (feature_name)),
    shares AS (
        SELECT feature_name, baseline_rows, live_rows, bins,
               (count(*) FILTER (NOT live) + 0.5) / (baseline_rows + 0.5 * bins) AS expected,
               (count(*) FILTER (live) + 0.5) / (live_rows + 0.5 * bins) AS actual
        FROM (SELECT *, unnest(range(bins)) AS bin FROM features)
        LEFT JOIN binned USING (feature_name, bin)
        GROUP BY feature_name, baseline_rows, live_rows, bins, bin)
    SELECT feature_name, baseline_rows, live_rows, bins,
           sum((actual - expected) * ln(actual / expected)) AS psi
    FROM shares GROUP BY ALL
"""

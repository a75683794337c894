"""DuckDB reference query for the only ``plans.study`` result with exact expected values."""

from txnrisk.columns import MODEL_FEATURES
from txnrisk.plans.features_sql import TRAINING_SET

MODEL_FRAME = f"""
SELECT txn_id, {", ".join(MODEL_FEATURES)}, is_fraud FROM ({TRAINING_SET}) WHERE is_fraud IN (0, 1)
"""

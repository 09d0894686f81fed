"""Click-through prediction on Spark: parse, split, encode, train, score and evaluate.

Jobs are defined in ``clickloom.plans``. This module exports their configuration classes.
"""

from clickloom.operators.splits import SplitRule
from clickloom.streaming.runner import StreamOptions
from clickloom.tasks.descent import Descent

__all__ = ["Descent", "SplitRule", "StreamOptions"]
__version__ = "0.1.0"

"""Operators that prepare text corpora for training language models. Nothing else in Terrace imports them."""

from terrace.operators.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

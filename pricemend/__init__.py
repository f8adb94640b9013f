"""Impute marketplace prices missed by a crawler, using price history and a few manually verified prices."""

__version__ = "0.3.0"

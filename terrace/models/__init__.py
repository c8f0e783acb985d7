"""Tariff, travel time and demand models fitted on the silver layer, used as baselines for validating new data."""

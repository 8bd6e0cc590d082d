"""Modelling jobs: range and bias estimation, forecasting, classification and template mining."""

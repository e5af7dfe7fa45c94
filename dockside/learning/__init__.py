"""Models fitted to the silver tables for risk scoring, forecasting and adjusted comparisons."""

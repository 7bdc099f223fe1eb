"""Models trained on the observations: regime clustering, classification, band imputation, forecasting and kriging."""

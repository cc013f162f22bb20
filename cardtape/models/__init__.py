"""Models trained on market data, with their feature engineering and holdout evaluation."""

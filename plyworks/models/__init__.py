"""Feature engineering, training and scoring for the models fitted on the parsed tables."""

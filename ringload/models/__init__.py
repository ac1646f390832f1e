"""ALS model configuration, training and exported results."""

"""A linear model of tips: features, fitting, tuning and scoring."""

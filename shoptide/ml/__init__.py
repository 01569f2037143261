"""Models: the repeat-buyer random forest and baselines, shopper segments and recommendations."""

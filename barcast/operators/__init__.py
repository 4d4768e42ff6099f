"""DataFrame-to-DataFrame operators of the bar, feature, split, model and report stages."""

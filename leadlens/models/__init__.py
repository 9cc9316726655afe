"""Model preparation, learners and positive-unlabeled / unsupervised scores."""

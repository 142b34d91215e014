"""Models trained on exposure features, each with a training and a scoring step."""

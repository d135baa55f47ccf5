"""Language models that are trained on a corpus and score the likelihood of its documents."""

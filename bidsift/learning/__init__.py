"""Feature vectors, classifiers, model selection, ensembles and model explanations."""

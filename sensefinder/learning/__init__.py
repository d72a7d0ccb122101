"""Models trained on the dictionary: clusters and topics, latent spaces, classifiers and relevance."""

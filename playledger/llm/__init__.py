"""Preparing large text collections for language-model training, as Spark jobs over documents and pages."""

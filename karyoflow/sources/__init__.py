"""Readers for alignments, variants, genomes, loci and the stored tables."""

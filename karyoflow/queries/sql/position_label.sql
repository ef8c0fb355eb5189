SELECT contig, pos, 'chr' || contig || ':' || pos AS locus
FROM catalog_loci

"""Studies: resumable pipelines that build all the tables of one domain in order."""

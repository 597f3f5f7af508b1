"""Operators that turn a raw web corpus into training data.

Each module holds one operator, working on whole tables, and most have a run_*
query that applies it to the tables in a folder:

url_filter        exact URL block lists without joins (Bloom filter cascade)
quality           line-first cleaning and document rejection
line_templates    lines recurring across documents, variable fields aside
simhash           near duplicates within a few fingerprint bits
licenses          licence notices by a trained paragraph classifier
packing           documents concatenated and cut into fixed sequences
personal_data     personal data, disguised forms included
warc              web archives with segmented records
hidden_markov     text likelihood under a hidden Markov model
decontamination   passages of benchmark items inside documents
bin_packing       whole documents in as few sequences as possible
collocations      phrases whose words belong together, by partitioned mining
conversation_repair  conversations put in order at least cost
"""

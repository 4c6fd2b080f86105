"""A hierarchical Pitman-Yor bigram language model trained on a full corpus.

In Chinese restaurant process terms, each context word is a restaurant whose customers are the
tokens that follow it. These restaurants share one parent restaurant, whose customers are their
tables and whose base distribution is uniform. See Teh, "A Hierarchical Bayesian Language Model
based on Pitman-Yor Processes", 2006.

    text       tokenization, and unigram and bigram keys
    seating    Gibbs sampling steps
    priors     maximum-likelihood discount and strength for a seating arrangement
    blocks     packed row format for storing and shuffling counts in Spark
    training   bigram counting and sharded Gibbs sampling
    scoring    lookup of each token's averaged predictive probability
"""

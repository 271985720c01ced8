"""CLI entry point for the corpus jobs: `python -m holdfast.llm JOB --data-dir ...`."""

from holdfast import cli
from holdfast.llm.collocations import top_collocations
from holdfast.llm.conversations import conversation_token_counts, packed_conversations
from holdfast.llm.exact_dedup import exact_duplicate_groups
from holdfast.llm.fingerprints import document_sketches
from holdfast.llm.language_id import language_predictions
from holdfast.llm.mixing import source_mix
from holdfast.llm.neighbours import nearest_embeddings
from holdfast.llm.packing import packed_documents
from holdfast.llm.pii import pseudonymised_documents
from holdfast.llm.simhash import simhash_groups
from holdfast.llm.token_counts import sentence_token_counts
from holdfast.llm.toxicity import toxicity_scores
from holdfast.llm.url_filter import url_verdicts
from holdfast.llm.whitening import whitened_embeddings

JOBS = {
    job.__name__: job
    for job in (
        conversation_token_counts,
        document_sketches,
        exact_duplicate_groups,
        language_predictions,
        nearest_embeddings,
        packed_conversations,
        packed_documents,
        pseudonymised_documents,
        sentence_token_counts,
        simhash_groups,
        source_mix,
        top_collocations,
        toxicity_scores,
        url_verdicts,
        whitened_embeddings,
    )
}

if __name__ == "__main__":
    cli.main(offered=JOBS)

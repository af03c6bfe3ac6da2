"""Every named job and, where its result can be stated exactly, its reference SQL."""

from __future__ import annotations

from ..streaming import feed, lines, windows
from . import corpus, documents, duplicates, history, models, profiles, publication, ranking, reference_sql, sketches, usage

JOBS = {
    "ranked_longest_words": ranking.ranked_longest_words,
    "labelled_longest_words": ranking.labelled_longest_words,
    "sequential_longest_words": ranking.sequential_longest_words,
    "requested_longest_words": ranking.requested_longest_words,
    "documents_longest_words": ranking.documents_longest_words,
    "overall_longest_word": ranking.overall_longest_word,
    "keep_empty_languages": ranking.keep_empty_languages,
    "first_longest_word": ranking.first_longest_word,
    "longest_words_as_of": ranking.longest_words_as_of,
    "longest_word_per_file": ranking.longest_word_per_file,
    "top_k_longest_words": ranking.top_k_longest_words,
    "all_tied_longest_words": ranking.all_tied_longest_words,
    "casefolded_longest_words": ranking.casefolded_longest_words,
    "normalized_longest_words": ranking.normalized_longest_words,
    "blocklisted_longest_words": ranking.blocklisted_longest_words,
    "winner_occurrences": ranking.winner_occurrences,
    "variant_agreement": ranking.variant_agreement,
    "corpus_snapshot_merge": corpus.corpus_snapshot_merge,
    "corpus_ingest_validation": corpus.corpus_ingest_validation,
    "corpus_languages": corpus.corpus_languages,
    "corpus_lines": corpus.corpus_lines,
    "corpus_files": corpus.corpus_files,
    "tokenize": corpus.tokenize,
    "vocabulary": corpus.vocabulary,
    "word_lengths": corpus.word_lengths,
    "misplaced_files": corpus.misplaced_files,
    "run_language_resolution": corpus.run_language_resolution,
    "word_frequencies": profiles.word_frequencies,
    "top_frequent_words": profiles.top_frequent_words,
    "word_length_histogram": profiles.word_length_histogram,
    "language_summary": profiles.language_summary,
    "shared_vocabulary": profiles.shared_vocabulary,
    "words_unique_to_language": profiles.words_unique_to_language,
    "file_statistics": profiles.file_statistics,
    "blocklist_hits": profiles.blocklist_hits,
    "junk_run_words": profiles.junk_run_words,
    "encoding_damage_report": profiles.encoding_damage_report,
    "boilerplate_lines": profiles.boilerplate_lines,
    "folder_name_collisions": profiles.folder_name_collisions,
    "manifest_entries": profiles.manifest_entries,
    "manifest_reconciliation": profiles.manifest_reconciliation,
    "duplicate_file_contents": duplicates.duplicate_file_contents,
    "near_duplicate_file_groups": duplicates.near_duplicate_file_groups,
    "folder_duplicate_groups": duplicates.folder_duplicate_groups,
    "longest_non_compound_word": duplicates.longest_non_compound_word,
    "event_feed_clean": history.event_feed_clean,
    "record_progression": history.record_progression,
    "file_version_history": history.file_version_history,
    "text_folder_publication": publication.text_folder_publication,
    "file_version_changes": history.file_version_changes,
    "spelling_correction_candidates": usage.spelling_correction_candidates,
    "word_collocations": usage.word_collocations,
    "phrase_occurrences": usage.phrase_occurrences,
    "file_keywords": usage.file_keywords,
    "stale_listing_report": corpus.stale_listing_report,
    "author_longest_words": ranking.author_longest_words,
    "vocabulary_growth_by_month": history.vocabulary_growth_by_month,
    "approx_vocabulary_size": sketches.approx_vocabulary_size,
    "approx_word_length_quantiles": sketches.approx_word_length_quantiles,
    "approx_top_frequent_words": sketches.approx_top_frequent_words,
    "approx_vocabulary_similarity": sketches.approx_vocabulary_similarity,
    "language_identification": models.language_identification,
    "misfiled_file_detection": models.misfiled_file_detection,
    "streaming_longest_words": lines.streaming_longest_words,
    "streaming_vocabulary_size": lines.streaming_vocabulary_size,
    "streaming_record_alerts": lines.streaming_record_alerts,
    "edit_sessions_stream": windows.edit_sessions_stream,
    "unscanned_files_stream": windows.unscanned_files_stream,
    "daily_change_counts_stream": feed.daily_change_counts_stream,
    "incremental_longest_words_refresh": feed.incremental_longest_words_refresh,
    "longest_word": documents.longest_word,
    "select_languages": documents.select_languages,
    "skip_empty_languages": documents.skip_empty_languages,
    "exclude_words": documents.exclude_words,
    "one_language_per_length": documents.one_language_per_length,
    "rank_languages": documents.rank_languages,
    "report_ranked": documents.report_ranked,
    "report_labelled": documents.report_labelled,
    "documents_vocabulary_sizes": documents.documents_vocabulary_sizes,
    "longest_words_by_source": documents.longest_words_by_source,
}

REFERENCE_SQL = {
    name: getattr(reference_sql, name.upper())
    for name in JOBS
    if hasattr(reference_sql, name.upper())
}
